"""The star-schema warehouse: its tables, nightly sync and reports."""
