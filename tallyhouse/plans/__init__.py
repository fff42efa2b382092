"""Declarative source-to-table mapping specs and the loader that executes them."""

from tallyhouse.plans.inputs import CsvFiles, Rows, StagedFiles
from tallyhouse.plans.loader import LoadResult, load
from tallyhouse.plans.spec import MappingSpec

__all__ = ["CsvFiles", "LoadResult", "MappingSpec", "Rows", "StagedFiles", "load"]
