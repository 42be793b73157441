"""Persistence of results and intermediate data as Parquet folders on shared storage."""
