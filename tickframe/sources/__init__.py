"""Readers for landing tables, CSV files, JSON responses and live feeds."""
