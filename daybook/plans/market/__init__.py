"""Market data: quotes, derived price and rate tables, and the security master."""
