"""Readers and writers for input tables, CSV files, boundaries, output tables and scratch storage."""
