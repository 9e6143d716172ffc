"""Readers for tables, delimited text and zip archives, and the versioned tables that jobs write."""
