"""Reusable DataFrame operators: relational helpers, latest-version selection, as-of join,
exact and approximate quantiles, distributions, windows and HTML extraction."""
