"""Parquet on shared storage: scratch space, writes with row counts, and atomic multi-table commits."""
