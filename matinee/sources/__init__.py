"""I/O for Parquet tables, delimited files, event files and scratch directories."""
