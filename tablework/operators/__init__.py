"""Counting, filtering, aggregation, joins, top-k and merges as DataFrame functions."""
