"""Per-file helpers that run on executors, for container formats that Spark does not support natively."""
