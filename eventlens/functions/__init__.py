"""Column expressions and per-row helpers used inside Spark tasks."""
