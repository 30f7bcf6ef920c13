"""Reusable DataFrame operators: shares, top-k, distributed rank, series windows, pair counts."""
