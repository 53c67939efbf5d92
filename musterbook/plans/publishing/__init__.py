"""Publish a report to a file-based table, a database or CSV files."""
