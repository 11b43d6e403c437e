"""Data sources: CSV extracts, data folders, the Parquet warehouse and relational databases."""
