"""Readers and writers for input tables, CSV files, job outputs and tables that support upserts."""
