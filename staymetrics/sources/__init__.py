"""Readers and writers for Parquet, CSV, databases, the warehouse and scratch storage."""
