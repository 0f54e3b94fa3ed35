"""Trading activity: active account counts, fill latency, and the business dates used by daily jobs."""
