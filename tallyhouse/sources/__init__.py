"""Readers for result tables and result files, and writers for CSV exports."""
