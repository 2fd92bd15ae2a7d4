"""Readers: delimited text with inferred or declared schemas, and named Parquet tables."""
