"""Readers for input tables and CSV files, and idempotent storage for results."""
