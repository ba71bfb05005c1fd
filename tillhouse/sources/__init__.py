"""Readers and writers for files, catalog tables, databases and web services."""
