"""Position tracking from fills, valuation and exchange reporting."""
