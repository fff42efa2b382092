"""A single-writer, transactional warehouse backed by plain Parquet files.

An import writes to a dozen tables and must be atomic, which in-place appends cannot guarantee.
Each job therefore writes to its own staging directory and commits by publishing a small version
manifest that lists the directories of every table::

    <warehouse>/load-<random>/<table>-<n>/   rows staged by one job
    <warehouse>/versions/<number>.json       the highest number is the current version

Committed files are never overwritten or deleted, so readers are isolated from running jobs.
There is no locking. A job detects commits completed while it ran, but two simultaneous commits
can both succeed and cause a lost update, so the scheduler must serialize writers.
"""

from __future__ import annotations

import copy
import itertools
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.errors import ConcurrentWriteError
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.operators.frames import union_all
from tallyhouse.runtime.literals import create_literal_df
from tallyhouse.runtime.scratch import WriteResult, write_table
from tallyhouse.runtime.storage import StoragePath, ManagedFolder
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema import EVALUATION, Schema
from tallyhouse.warehouse.snapshot import Snapshot
from tallyhouse.warehouse.tables import Tables

log = logging.getLogger(__name__)

# Sentinel listed among a table's paths while the table still includes rows from the snapshot.
_SNAPSHOT = "<snapshot>"


@dataclass
class Version:
    """Point-in-time manifest of the directories and files in each table and quarantine dataset."""

    number: int = 0
    snapshot: str | None = None
    tables: dict[str, list[str]] = field(default_factory=dict)
    set_aside: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class TableSplit:
    """A table split by file into the ``rows`` to rewrite and the unaffected remainder."""

    rows: DataFrame
    other_rows: DataFrame
    other_parts: list[str]


def _relative_part_path(file: str) -> str:
    """Return a data file's path relative to the warehouse: ``<job dir>/<table dir>/<file name>``."""
    return "/".join(file.split("/")[-3:])


def _part_folder(part: str) -> str:
    return "/".join(part.split("/")[:2])


class _VersionReader(Tables):
    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema, version: Version
    ):
        super().__init__(spark, schema)
        self.folder = folder
        self.version = version

    @cached_property
    def _snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.version.snapshot)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def has_table(self, name: str) -> bool:
        """Return whether the table has ever been written. Unwritten tables read as empty."""
        return name in self.version.tables

    def read(self, name: str, audit: str = "") -> DataFrame:
        """Read the table, including any ``audit`` columns (given as DDL) written with its rows."""
        return self._read_parts(name, self.version.tables.get(name, []), audit)

    def _read_parts(
        self, name: str, parts: Sequence[str], audit: str = ""
    ) -> DataFrame:
        schema_ddl = self.schema.table(name).ddl + (f", {audit}" if audit else "")
        paths = [f"{self.folder}/{part}" for part in parts if part != _SNAPSHOT]
        dfs = [self._snapshot[name]] if _SNAPSHOT in parts else []
        if paths:
            dfs.append(self.spark.read.schema(schema_ddl).parquet(*paths))
        elif audit or not dfs:
            dfs.append(create_literal_df(self.spark, [], schema_ddl))
        return union_all(dfs)


class Warehouse(_VersionReader):
    """The tables of ``schema`` stored in ``folder``, as of the latest commit known to this instance.

    A new warehouse is empty, or is initialized from the :class:`Snapshot` in the ``snapshot``
    directory, which is read in place rather than copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema = EVALUATION,
        snapshot: str | None = None,
    ):
        tables = {name: [_SNAPSHOT] for name in EVALUATION} if snapshot else {}
        super().__init__(
            spark, folder, schema, Version(snapshot=snapshot, tables=tables)
        )
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version to pick up commits from other writers."""
        file_names = StoragePath(self.spark, f"{self.folder}/versions").child_names()
        version_numbers = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        if max(version_numbers, default=0) > self.version.number:
            self.version = Version(
                **json.loads(self._version_file(max(version_numbers)).read_text())
            )

    def set_aside(self, kind: str) -> DataFrame | None:
        """Return the rows quarantined under ``kind``, or None if there are none."""
        paths = [
            f"{self.folder}/{part}" for part in self.version.set_aside.get(kind, [])
        ]
        return (
            self.spark.read.option("mergeSchema", True).parquet(*paths)
            if paths
            else None
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes in the ``with`` block atomically, or roll them back if it fails."""
        self.refresh()
        staging_dir = ManagedFolder(self.spark, self.folder, "load")
        transaction = Transaction(self, staging_dir.name)
        try:
            yield transaction
        except BaseException:
            staging_dir.remove()
            raise
        if transaction.version != self.version:
            self._commit(transaction.version, staging_dir)

    def _commit(self, version: Version, staging_dir: ManagedFolder) -> None:
        version.number += 1
        if not self._version_file(version.number).publish_text(
            json.dumps(asdict(version), indent=1)
        ):
            staging_dir.remove()
            raise ConcurrentWriteError(
                f"{self.folder} changed during this job; run the job again"
            )
        self.version = version

    def _version_file(self, number: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/versions/{number:08d}.json")


class Transaction(_VersionReader):
    """Staged, uncommitted changes. Reads within the transaction see its own writes.

    Each change is materialized eagerly, which keeps the query plan from growing across steps.
    Different tables may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse, staging_dir: str):
        super().__init__(
            warehouse.spark,
            warehouse.folder,
            warehouse.schema,
            copy.deepcopy(warehouse.version),
        )
        self._staging = staging_dir
        self._part_numbers = itertools.count(1)
        self._appended: dict[str, list[WriteResult]] = {}

    def highest_id(self, name: str) -> int:
        """Return the table's maximum id, or 0 if it is empty."""
        return (
            self[name].agg(F.max("id")).first()[0] or 0 if self.has_table(name) else 0
        )

    def append(
        self, name: str, df: DataFrame, audit: Sequence[str] = (), **metrics: Column
    ) -> WriteResult:
        """Conform ``df`` to the table's schema and append it.

        The ``audit`` columns, such as row lineage, are written with the rows but are not part of
        the table schema. ``metrics`` are aggregates to compute during the write.
        """
        part, result = self._stage(
            name, conform_to_schema(df, self.schema.table(name), audit), metrics
        )
        if result.count:
            self.version.tables.setdefault(name, []).append(part)
            self._appended.setdefault(name, []).append(result)
        log.info("%s: %d rows appended", name, result.count)
        return result

    def portion_with(
        self, name: str, filter_affected: Callable[[DataFrame], DataFrame]
    ) -> TableSplit:
        """Split the table into the files to rewrite, where ``filter_affected`` matches rows, and the rest.

        Only file paths are collected, and a directory with no matches remains a single manifest entry.
        Snapshot rows are always rewritten, because snapshot files also contain other tables.
        """
        parts = self.version.tables.get(name, [])
        affected_parts = {_SNAPSHOT}.intersection(parts)
        candidate_parts = set(parts) - {_SNAPSHOT}
        if candidate_parts:
            target_df = self._read_parts(name, sorted(candidate_parts)).withColumn(
                "_file", col("_metadata.file_path")
            )
            affected_parts |= {
                _relative_part_path(file)
                for (file,) in filter_affected(target_df)
                .select("_file")
                .distinct()
                .collect()
            }
        if affected_dirs := candidate_parts & set(map(_part_folder, affected_parts)):
            candidate_parts = candidate_parts - affected_dirs | set(
                map(
                    _relative_part_path,
                    self._read_parts(name, sorted(affected_dirs)).inputFiles(),
                )
            )
        other_parts = sorted(candidate_parts - affected_parts)
        return TableSplit(
            self._read_parts(name, sorted(affected_parts)),
            self._read_parts(name, other_parts),
            other_parts,
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        audit: Sequence[str] = (),
        portion: TableSplit | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Like :meth:`append`, but overwrite the whole table, or only the files selected by ``portion``."""
        part, result = self._stage(
            name, conform_to_schema(df, self.schema.table(name), audit), metrics
        )
        self.version.tables[name] = [*(portion.other_parts if portion else ()), part]
        log.info("%s: %d rows written", name, result.count)
        return result

    def set_aside(self, kind: str, df: DataFrame) -> int:
        """Quarantine rejected rows for manual review and return their count."""
        part, result = self._stage(kind, df, {})
        if result.count:
            self.version.set_aside.setdefault(kind, []).append(part)
            log.warning("%s: %d rows set aside", kind, result.count)
        return result.count

    def appended(self) -> dict[str, DataFrame]:
        """Return the rows appended in this transaction, keyed by table name."""
        return {
            name: union_all(
                result.rows.select(*self.schema[name].columns) for result in results
            )
            for name, results in self._appended.items()
        }

    def appended_count(self, name: str) -> int:
        return sum(result.count for result in self._appended.get(name, []))

    def _stage(
        self, label: str, df: DataFrame, metrics: dict[str, Column]
    ) -> tuple[str, WriteResult]:
        part = f"{self._staging}/{label}-{next(self._part_numbers)}"
        return part, write_table(df, f"{self.folder}/{part}", **metrics)


def create_tables(
    spark: SparkSession,
    folder: str,
    schema: Schema = EVALUATION,
    fill_from: Tables | None = None,
) -> Warehouse:
    """Create the tables of ``schema`` missing from ``folder``, with their declared types.

    Existing tables are unchanged. New tables are empty, or copied by name from ``fill_from``.
    """
    warehouse = Warehouse(spark, folder, schema)
    with warehouse.transaction() as tx:
        source = fill_from or warehouse

        def create_table(name: str) -> None:
            tx.replace(name, source[name])

        run_concurrently(
            spark,
            *[partial(create_table, name) for name in schema if not tx.has_table(name)],
        )
    return warehouse
