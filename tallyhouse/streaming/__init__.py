"""Incremental jobs that process all data that has arrived since their last run, then stop.

Spark's checkpoint tracks each job's progress. Replaying a batch after a crash is idempotent,
so every row is applied to the warehouse exactly once.
"""
