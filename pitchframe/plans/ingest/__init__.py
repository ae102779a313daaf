"""Audit and load incoming CSV files."""
