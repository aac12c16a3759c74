"""Reusable DataFrame operators with no clinic-specific logic.

Each handles data skew: a hot key with a third of all rows is still distributed across many tasks.
"""
