"""Jobs that process landed files: CSV exports and revised workbooks."""
