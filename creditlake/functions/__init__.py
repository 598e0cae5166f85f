"""Column-level expressions shared by the jobs."""
