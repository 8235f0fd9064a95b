"""The warehouse: table definitions, write validation rules, and transactional Parquet tables."""
