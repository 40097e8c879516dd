"""Reading and writing tables: declared-schema reads, header CSV, JSON code dictionaries,
count extracts, keyed part folders, snapshot refresh and Parquet storage."""
