"""Track the omnibus, order route and clearing broker that each account uses on each exchange."""
