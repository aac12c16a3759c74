"""Daily loads, a star-schema warehouse and reports for a chain of clinics, on PySpark."""

__version__ = "0.1.0"
