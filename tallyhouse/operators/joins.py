"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.functions.text import column
from tallyhouse.operators.frames import all_of
from tallyhouse.runtime.session import task_count
from tallyhouse.runtime.storage import input_bytes, is_small

_SMALL_TABLE_BYTES = 1 << 20

# With this many counters per task, the sketch cannot miss a key that has half a task's worth of rows.
_COUNTERS_PER_TASK = 8
# A large sketch is hash-partitioned into at most this many sketches, which are merged in parallel.
_SKETCHES_PER_KEY = 16


class HotKeys:
    """Detects values of ``keys`` that have more than half as many rows as an average task.

    All keys are sketched lazily in a single pass, on first access.
    """

    def __init__(self, rows: DataFrame, *keys: str | Sequence[str]):
        self._rows = rows
        self._keys = [_key_columns(key) for key in keys]

    def of(self, key: str | Sequence[str]) -> dict[int, float]:
        """Map the ``xxhash64`` of each hot value of ``key`` to its row count as a multiple of an average task's."""
        return self._hashes[self._keys.index(_key_columns(key))]

    @cached_property
    def _hashes(self) -> list[dict[int, float]]:
        num_tasks = task_count(self._rows.sparkSession)
        num_sketches = min(_SKETCHES_PER_KEY, -(-num_tasks // 64))
        num_counters = max(300, _COUNTERS_PER_TASK * num_tasks // num_sketches)
        hashed_df = self._rows.select(
            posexplode(array(*[xxhash64(*key) for key in self._keys]))
        )
        sketches_df = hashed_df.groupBy("pos", pmod("col", lit(num_sketches))).agg(
            count("*").alias("rows"),
            expr(f"approx_top_k(col, {num_counters // 2}, {num_counters})").alias(
                "frequent"
            ),
        )
        totals = Counter()
        counts = [{} for _ in self._keys]
        for sketch in sketches_df.collect():
            totals[sketch.pos] += sketch.rows
            counts[sketch.pos].update(sketch.frequent)
        loads = [
            {key_hash: n * num_tasks / totals[i] for key_hash, n in key_counts.items()}
            for i, key_counts in enumerate(counts)
        ]
        return [
            {key_hash: load for key_hash, load in key_loads.items() if load > 0.5}
            for key_loads in loads
        ]


def _key_columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    keys_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one or a few rows per key, salting hot keys to avoid stragglers.

    Uses a plain join if the lookup can be broadcast or ``rows`` is too small for skew to matter. Otherwise
    one pass over the join key finds the hot keys; their rows are salted across tasks and their lookup
    rows are replicated to match. Adaptive query execution is not enough: it uses compressed size, which
    underestimates a hot key's near-identical rows, and it skips joins that follow an aggregate on the join key.

    ``how`` is inner, left, left_semi or left_anti. If ``rows`` is expensive to compute, pass a cheaper
    table with a similar key distribution as ``keys_like``. Pass a :class:`HotKeys` instead to share it
    across several joins of one table. The result never depends on which keys are hot.
    """
    key = _key_columns(key)
    if not isinstance(keys_like, HotKeys):
        keys_like = HotKeys(rows if keys_like is None else keys_like, key)
    # Equal keys of different types hash differently, so the two sides would disagree on which keys are hot.
    skip_salting = (
        is_small(lookup)
        or is_small(rows, times=4)
        or rows.select(*key).dtypes != lookup.select(*key).dtypes
    )
    hot_keys = {} if skip_salting else keys_like.of(key)
    if hot_keys:
        num_buckets = _salt_bucket_count(key, hot_keys)
        rows = rows.withColumn(
            "_salt", pmod(_deterministic_salt(rows, key), num_buckets)
        )
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
        key.append("_salt")
    joined_df = (
        join_null_safe(rows, lookup, key, how)
        if nulls_match
        else rows.join(lookup, key, how)
    )
    return joined_df.drop("_salt") if hot_keys else joined_df


def _salt_bucket_count(key: Sequence[str], hot_keys: dict[int, float]) -> Column:
    """Return the number of salt buckets for a row's key, so that each is at most a quarter of an average task."""
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, load in hot_keys.items():
        hashes_by_bucket_count[1 << int(4 * load).bit_length()].append(f"{key_hash}L")
    # Build a SQL string, because the Column API would make a JVM call for each of thousands of values.
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    cases = " ".join(
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {num_buckets}"
        for num_buckets, hashes in hashes_by_bucket_count.items()
    )
    return expr(f"CASE {cases} ELSE 1 END")


def _deterministic_salt(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return a salt that varies among the rows of a key but is stable across task retries."""
    bigint_cols = [
        column(name)
        for name, dtype in rows.dtypes
        if dtype == "bigint" and name not in key
    ]
    return F.hash(spark_partition_id(), *bigint_cols[:1])


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table that is expected to stay small, after checking its input size."""
    return broadcast(rows) if input_bytes(rows) <= _SMALL_TABLE_BYTES else rows


def join_null_safe(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` using null-safe equality, so null keys match each other."""
    key_aliases = {name: f"_other_{name}" for name in key}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
