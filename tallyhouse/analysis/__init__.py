"""Summaries and comparisons computed from raw results and from stored measures."""
