"""Writers for reloadable Parquet tables, report files and relational databases."""
