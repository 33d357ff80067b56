"""Readers for the tables, CSV files and CSV export lines the jobs consume."""
