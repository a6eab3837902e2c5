"""End-to-end batch jobs that write their results to an output directory."""
