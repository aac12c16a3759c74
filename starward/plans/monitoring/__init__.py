"""Monitoring of warehouse loads based on the audit log."""
