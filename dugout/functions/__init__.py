"""Column-level rules shared by the jobs."""
