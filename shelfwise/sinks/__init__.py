"""Writers: catalog tables as Parquet and reports as CSV files."""
