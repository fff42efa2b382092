"""Data quality checks. Parquet does not enforce constraints, so each check returns the violations."""
