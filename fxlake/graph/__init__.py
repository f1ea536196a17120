"""Daily rates as one graph per date, with currency codes as nodes and rates as edges."""
