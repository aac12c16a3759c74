"""Data quality checks that find operational data a load will reject, truncate or drop."""
