"""Schemas of the record types, Parquet table access and text-file readers."""
