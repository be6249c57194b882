"""Readers for the raw sources, and writers for tables, reports, models and database exports."""
