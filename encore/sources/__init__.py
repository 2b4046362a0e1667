"""Readers and writers: landed tables, CSV and JSON files, the result store, message topics, shared folders."""
