"""Column expressions: they take and return columns and never start a job."""
