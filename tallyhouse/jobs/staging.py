"""Load staged measure files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tallyhouse.jobs import specs
from tallyhouse.plans import LoadResult, MappingSpec, StagedFiles
from tallyhouse.plans.loader import stage_load
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.placeholders import PlaceholderFiller

log = logging.getLogger(__name__)


def load_measure_files(warehouse: Warehouse, files: DataFrame) -> LoadResult:
    """Append the records in staged ``files`` to the measure table, as :func:`tallyhouse.load` does.

    A measure whose measurand is missing or unknown (999) references the placeholder element, which
    is committed in the same transaction as the measures.
    """
    with warehouse.transaction() as tx:
        spec = MappingSpec.of(
            specs.build_staged_measures_spec(PlaceholderFiller(tx).id_in("element")),
            tx.schema,
        )
        result = stage_load(tx, StagedFiles(files, spec.table), spec)
    log.info("%d staged measures loaded, %d rejected", result.loaded, result.rejected)
    return result
