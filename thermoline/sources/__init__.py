"""Readers and writers: raw tables, CSV files, landing lines, carrier feeds and published tables."""
