"""Table, key and value domain definitions that drive loads and data quality checks."""

from tallyhouse.schema.evaluation import EVALUATION
from tallyhouse.schema.model import Attribute, ForeignKey, Schema, Table

__all__ = ["EVALUATION", "Attribute", "ForeignKey", "Schema", "Table"]
