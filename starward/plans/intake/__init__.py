"""Ingestion of the clinics' daily files and the operational table extracts."""
