"""Reading and writing tables: declared schemas, CSV and Parquet, raw exports, upserts."""
