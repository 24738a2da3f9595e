"""Exact and sketch-based reports on customers, revenue, products, returns and baskets."""
