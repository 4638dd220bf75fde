"""Readers for raw JSON files and for exported Parquet datasets."""
