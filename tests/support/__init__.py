"""Test data builders, result comparison helpers, and pure-Python reference implementations of the file jobs."""
