"""Relational jobs over the landed tables and the star schema."""
