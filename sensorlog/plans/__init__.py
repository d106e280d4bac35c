"""End-to-end jobs. Each reads the stored tables from a folder (one Parquet dataset per
table) and returns a DataFrame; jobs that must persist a result write it and return what
they read back. Reference SQL beside a job states its result for DuckDB over the same
tables, registered as views under their table names."""
