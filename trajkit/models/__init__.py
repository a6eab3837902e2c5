"""Models fitted and applied by Spark jobs, and hooks for plugging in custom models."""
