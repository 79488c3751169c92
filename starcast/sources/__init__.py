"""Readers for Parquet tables and ``::``-delimited archives."""
