"""Column expressions used inside the jobs; all are built-in Spark functions."""
