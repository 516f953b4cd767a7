"""End-to-end jobs: each reads the workload's tables from a data folder and returns a DataFrame."""
