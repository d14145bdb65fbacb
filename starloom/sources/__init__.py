"""Readers for CSV exports and for the shop's Parquet tables."""
