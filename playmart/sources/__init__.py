"""Data sources: incoming JSON files, their field-mapping descriptor, and Parquet snapshots."""
