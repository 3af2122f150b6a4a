"""I/O for delivered CSV files, Parquet tables and the shared scratch folder."""
