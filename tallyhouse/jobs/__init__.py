"""Warehouse load and maintenance jobs. Each job commits its changes atomically."""
