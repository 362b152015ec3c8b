"""Review reports by category, location, product, time and word."""
