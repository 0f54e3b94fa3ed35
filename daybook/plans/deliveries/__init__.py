"""Monitoring of delivered files: manifest, timeliness, schema and contents."""
