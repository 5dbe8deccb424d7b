"""Data sources and sinks: Parquet datasets, file stages, CSV files and table stores."""
