"""Readers for Parquet tables and uploaded CSV files."""
