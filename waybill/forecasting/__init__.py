"""Models that predict delivery time, lateness and negative reviews per order."""
