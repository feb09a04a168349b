"""Data sources and storage: downloads, Parquet folders and the warehouse."""
