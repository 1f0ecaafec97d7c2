"""Readers and writers for tables, JSON responses, CSV files and shared storage."""
