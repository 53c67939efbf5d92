"""Readers for source tables, the landing zone, CSV exports and workbooks."""
