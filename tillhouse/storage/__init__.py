"""Storage layer: Parquet tables with atomic writes, scratch space, and JDBC databases."""
