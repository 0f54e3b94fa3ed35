"""Jobs that process the daily order gateway logs."""
