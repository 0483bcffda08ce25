"""Structured Streaming jobs that process incoming Parquet files."""
