"""Test data, pure-Python reference implementations of the queries, and comparison helpers."""
