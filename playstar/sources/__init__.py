"""Readers and writers: landed tables, raw JSON loads and the warehouse catalog."""
