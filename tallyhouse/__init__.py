"""A warehouse for model evaluation results, built on PySpark."""

from tallyhouse.plans import CsvFiles, Rows, load
from tallyhouse.runtime.session import build_session
from tallyhouse.schema import EVALUATION
from tallyhouse.warehouse import Snapshot, Warehouse, create_tables

__all__ = [
    "EVALUATION",
    "CsvFiles",
    "Rows",
    "Snapshot",
    "Warehouse",
    "build_session",
    "create_tables",
    "load",
]
