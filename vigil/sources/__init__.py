"""Inputs (catalog tables, Parquet folders, streams) and outputs (tables, views)."""
