"""Read-only views of the warehouse.

Every table except the metric catalog grows with the data. The catalog is broadcast if it is small enough.
Measures are pre-aggregated before joins wherever the result allows, and the remaining joins split
their hot keys to mitigate skew.
"""
