"""Readers and writers for CSV files, relational databases, catalog tables and the shared scratch directory."""
