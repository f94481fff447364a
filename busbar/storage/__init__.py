"""Parquet table storage for passing results between jobs."""
