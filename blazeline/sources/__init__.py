"""Readers and writers: archive tables, landed feed records, raw CSV exports and
versioned Parquet tables."""
