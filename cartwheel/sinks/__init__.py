"""Writers: CSV and JSON-array files, quoted exports and Parquet."""
