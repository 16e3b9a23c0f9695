"""Storage layer: atomically replaced Parquet tables and shared scratch space."""
