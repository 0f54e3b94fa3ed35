"""Structured Streaming jobs that update tables incrementally as input arrives.

The back office must process all late data, so there are no watermarks. State bounded by a set of
keys is kept in Spark's state store. State that would grow with history is kept in date-partitioned
tables, where a micro-batch reads and rewrites only the affected partitions. Every step is
idempotent, so the results do not depend on input order, batch boundaries or restarts.
"""
