"""Readers and writers for tables, CSV files, reports and settings."""
