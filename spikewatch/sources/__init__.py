"""Readers and writers: Parquet tables, CSV files, text reports and scratch space."""
