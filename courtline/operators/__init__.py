"""Reusable DataFrame operators: latest-scrape selection, ranks, scaling, splits, fits, metrics."""
