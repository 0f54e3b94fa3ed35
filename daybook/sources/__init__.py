"""Readers for stored tables, delivered files and their contents, and relational databases."""
