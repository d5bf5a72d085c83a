"""Column expressions. Nothing here shuffles rows or starts a job."""
