"""DataFrame to DataFrame steps. Every keyed step takes the series key columns,
so the same code serves one series (no keys) or many."""
