"""Readers for the claims sources: Parquet extracts, landed API responses,
landed document exports and relational tables."""
