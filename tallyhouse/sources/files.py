"""Load input files as a DataFrame: one row per file, with ``path``, ``arrived_at`` and ``content``.

Evaluation tools write many small files. Stored as rows, they are listed once, pruned by path
using Parquet statistics, and parsed in parallel like any other column.
"""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from tallyhouse.errors import LoadError
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import task_count
from tallyhouse.runtime.storage import StoragePath
from tallyhouse.schema.results import RESULT_FILES_DDL
from tallyhouse.sources import folders

# Half the CSV parser's large-file threshold, so that chunks need no further repartitioning.
CHUNK_SIZE = 1 << 19

_WILDCARD = re.compile(r"(\*\*?|#|\{\w+\})")
_WILDCARD_REGEX = {"*": "[^/]*", "**": "(?s:.*)", "#": "[0-9]+"}


def read_folder(spark: SparkSession, folder: str, pattern: str = "**") -> DataFrame:
    """Read the UTF-8 files under ``folder`` that match ``pattern`` (see :func:`filter_by_path_pattern`).

    Paths are relative to ``folder``; if it is a single file, the path is the file name. Only the
    subfolder in the pattern's literal prefix is listed. Empty files and names that start with a dot or
    an underscore are included; only Hadoop's ``_SUCCESS``, checksum and ``_temporary`` files are skipped.
    """
    return filter_by_path_pattern(
        materialize(_read(spark, folder, pattern, None).drop("records_before")), pattern
    )


def read_csv_in_chunks(
    spark: SparkSession, folder: str, pattern: str = "**", size: int = CHUNK_SIZE
) -> DataFrame:
    """Read CSV files of any size in chunks, selecting files as :func:`read_folder` does.

    Each file is streamed and split at record boundaries into rows of about ``size`` characters, each with
    the file's header and a ``records_before`` offset. The CSV readers return the same records as for whole files.
    """
    return filter_by_path_pattern(
        materialize(_read(spark, folder, pattern, size)), pattern
    )


def _read(
    spark: SparkSession, folder: str, pattern: str, chunk_size: int | None
) -> DataFrame:
    storage_path = StoragePath(spark, folder)
    num_partitions = task_count(spark)
    if not storage_path.exists():
        raise LoadError(f"{folder} does not exist")
    root = storage_path.qualified()
    subfolder = f"{root}/{_WILDCARD.split(pattern)[0].rpartition('/')[0]}".rstrip("/")
    children_df = spark.createDataFrame(
        pa.table({"uri": pa.array(folders.list_children(subfolder), pa.string())})
    )
    listing_schema = "path string, arrived_at timestamp_ntz, uri string"
    listing_df = children_df.repartition(num_partitions, "uri").mapInArrow(
        partial(folders.list_below, root), listing_schema
    )
    matched_df = (
        filter_by_path_pattern(listing_df, pattern)
        .select(*listing_df.columns)
        .repartition(num_partitions, "uri")
    )
    return matched_df.mapInArrow(
        partial(folders.read_listed, chunk_size),
        f"{RESULT_FILES_DDL}, records_before bigint",
    )


def filter_by_path_pattern(files_df: DataFrame, pattern: str) -> DataFrame:
    """Return the files whose entire path matches ``pattern``.

    ``*`` matches any text within one path segment, ``**`` any text across segments and ``#`` one or
    more digits. ``{name}`` matches like ``*`` and also captures the match in the column ``name``.
    """
    parts = _WILDCARD.split(pattern)
    wildcards = parts[1::2]
    regex = "".join(
        _WILDCARD_REGEX.get(part, "([^/]*)") if index % 2 else re.escape(part)
        for index, part in enumerate(parts)
    )
    regex = rf"\A{regex}\z"
    capture_names = [part[1:-1] for part in wildcards if part not in _WILDCARD_REGEX]

    # The regex alone is sufficient, but only the prefix and suffix filters are pushed down to the Parquet reader.
    path = col("path")
    matched_df = files_df.filter(
        path.startswith(parts[0]) & path.endswith(parts[-1]) & path.rlike(regex)
    )
    return matched_df.withColumns(
        {
            name: regexp_extract(path, regex, group)
            for group, name in enumerate(capture_names, 1)
        }
    )
