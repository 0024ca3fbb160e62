"""Readers and writers for landed tables, raw files and records, CSV exports and stored tables."""
