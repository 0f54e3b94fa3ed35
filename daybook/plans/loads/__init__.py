"""Jobs that load the brokers' daily trade, position, balance and statement files into tables."""
