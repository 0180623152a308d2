"""Readers and writers: input tables, CSV files, record streams and tables."""
