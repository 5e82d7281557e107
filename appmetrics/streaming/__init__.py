"""Structured Streaming ingest of the feeds from landing folders of Parquet files."""
