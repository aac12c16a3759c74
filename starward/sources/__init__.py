"""Data sources and sinks: drop folders, table extracts, databases and stored tables."""
