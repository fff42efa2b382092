"""Near-duplicate vector detection with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

Unit vectors with high cosine similarity are close in Euclidean distance, so their Gaussian projections
tend to fall into the same bin of a randomly shifted grid. Each hash table buckets the vectors by several
such bins, and vectors that share a bucket are compared exactly, in double precision.

Identical vectors are deduplicated first. An oversized bucket is split into blocks, and each pair of
blocks (a tile) is compared independently. Tasks emit link counts and a spanning forest, never all pairs.
Every table needs a shuffled copy of the vectors, so tables are processed a few at a time and each pass
frees its shuffle files. Shuffle disk usage therefore does not grow with the number of tables. Vectors are
stored once and are not shuffled after these passes: rows are joined to their group on a 128-bit digest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    xxhash64,
)

from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.text import column
from tallyhouse.llm.components import contract_edges, with_components
from tallyhouse.llm.parcels import write_large_intermediate
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.texts import mix_bits, with_derived_columns
from tallyhouse.operators.frames import pick, union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.session import task_count

BLOCK_SIZE = 768
TABLES_PER_PASS = 3

# A matrix product compares a vector with this many others in the time it takes to shuffle it once.
_RANDOM_COLLISION_BUDGET = 256

# Columns that identify a tile: the same-length vectors in a bucket, or in a (low, high) pair of its blocks.
_TILE_KEY = ("bucket", "table", "length", "low", "high")


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide under one quantized Gaussian projection."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-ratio * ratio / 2) / ratio
    )


@dataclass(frozen=True)
class LshTables:
    """LSH parameters: the number of hash ``tables``, the ``projections`` per table and the bin ``width``."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, seed: int
    ) -> LshTables:
        """Choose enough projections to limit random collisions and enough tables to reach the target recall."""
        radius = math.sqrt(2 - 2 * threshold)
        width = 4 * radius
        random_collision_prob = collision_probability(math.sqrt(2), width)
        projections = max(
            2,
            math.ceil(
                math.log(
                    _RANDOM_COLLISION_BUDGET / max(num_vectors, 1),
                    random_collision_prob,
                )
            ),
        )
        miss_prob = 1 - collision_probability(radius, width) ** projections
        return cls(math.ceil(math.log(1 - recall, miss_prob)), projections, width, seed)

    def buckets(self, vectors: RaggedArray) -> np.ndarray:
        """Return each vector's bucket in each table. Vectors of different lengths use separate projections."""
        buckets = np.zeros((len(vectors), self.tables), np.int64)
        for dimension in np.unique(vectors.lengths):
            row_indices = np.flatnonzero(vectors.lengths == dimension)
            unit_vectors = _l2_normalize(
                vectors.take(row_indices).values.reshape(-1, dimension)
            )
            rng = np.random.default_rng([self.seed, dimension])
            keys = rng.integers(0, 1 << 63, self.tables, np.uint64)
            for _ in range(self.projections):
                projected = unit_vectors @ rng.standard_normal((dimension, self.tables))
                bins = np.floor(
                    projected / self.width + rng.random(self.tables)
                ).astype(np.int64)
                keys = mix_bits(keys + bins.view(np.uint64))
            buckets[row_indices] = keys.view(np.int64)
        return buckets


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.999,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
    tables_per_pass: int = TABLES_PER_PASS,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per input row: ``vec_id``, ``n_links`` and ``component_id``, the component's smallest id.

    Pairs with cosine similarity below ``threshold`` are never linked. Pairs exactly at the threshold are
    found with probability ``recall``, more similar pairs with higher probability, and identical vectors
    always. A vector has no links if it is null, empty or zero, or contains a null, NaN or infinity.
    Vectors of different lengths are never linked. Duplicate rows are linked to each other. A row with
    a null id is clustered but never supplies the ``component_id``. Other columns are ignored.
    ``block_size`` bounds task memory and ``tables_per_pass`` bounds shuffle disk usage; neither
    changes the result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise TallyhouseError("threshold and recall must lie between 0 and 1")
    if min(block_size, tables_per_pass) < 1:
        raise TallyhouseError("block_size and tables_per_pass must be positive")
    df = pick(vectors, vec_id=column(vec_id), vector=column(embedding))
    is_valid = _is_valid_vector(F.col("vector"))

    distinct_df = (
        df.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    digest_cols = {f"digest_{half}": xxhash64(lit(half), "vector") for half in (0, 1)}
    lsh = LshTables.sized_for(df.count(), threshold, recall, seed)
    dtype = np.float32 if dict(df.dtypes)["vector"] == "array<float>" else np.float64
    hashed = _assign_lsh_buckets(
        distinct_df.withColumns({"node": monotonically_increasing_id(), **digest_cols}),
        lsh,
        dtype,
    )
    oversized = _find_oversized_buckets(hashed, block_size)
    passes = (
        _assign_tiles(hashed, oversized, start, tables_per_pass)
        for start in range(0, lsh.tables, tables_per_pass)
    )
    edges = union_all(
        [
            write_large_intermediate(
                _compare_within_tiles(tiles, threshold, dtype)
            ).rows
            for tiles in passes
        ]
    )

    components = with_components(
        hashed.select("node", "first_id"), pick(edges, left="node", right="root")
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (
        hashed.select("node", "copies", *digest_cols)
        .join(components, "node")
        .join(link_counts, "node", "left")
    )
    n_links = coalesce("links", lit(0)) + F.col("copies") - 1
    digests_df = pick(df.filter(is_valid), "vec_id", **digest_cols)
    clustered_df = join_lookup(
        digests_df,
        pick(groups, *digest_cols, "component_id", n_links=n_links),
        list(digest_cols),
    )
    invalid_df = pick(
        df.filter(~is_valid),
        "vec_id",
        n_links=lit(0).cast("bigint"),
        component_id="vec_id",
    )
    return clustered_df.select(*invalid_df.columns).unionByName(invalid_df)


def _is_valid_vector(vector: Column) -> Column:
    # Spark sorts NaN above infinity, so checking the maximum absolute value catches both.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return (has_no_nulls & (max_abs > 0) & (max_abs < math.inf)).eqNullSafe(True)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _assign_lsh_buckets(
    distinct_df: DataFrame, lsh: LshTables, dtype: type
) -> DataFrame:
    """Add a ``buckets`` column with one bucket per hash table and materialize the result.

    ``vector`` is packed as binary so that Spark copies it as one value rather than element by element.
    """

    def hash_vectors(embeddings: pa.Array) -> list[pa.Array]:
        vectors = RaggedArray.of_lists(embeddings)
        values = vectors.values.astype(dtype)
        buckets = lsh.buckets(vectors)
        return [
            RaggedArray(
                values.view(np.uint8), vectors.offsets * values.itemsize
            ).to_binary(),
            RaggedArray(
                buckets.ravel(), np.arange(len(buckets) + 1) * lsh.tables
            ).to_lists(),
        ]

    hashed = with_derived_columns(
        distinct_df,
        "vector",
        "vector binary, buckets array<bigint>",
        hash_vectors,
        None,
    )
    return write_large_intermediate(hashed).rows


def _find_oversized_buckets(hashed: DataFrame, block_size: int) -> DataFrame:
    """Return each ``bucket`` larger than ``block_size`` and the number of ``blocks`` to split it into."""
    buckets = hashed.select(explode("buckets").alias("bucket"))
    block_counts = buckets.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    return write_large_intermediate(block_counts.filter("blocks > 1")).rows


def _assign_tiles(
    hashed: DataFrame, oversized: DataFrame, first_table: int, num_tables: int
) -> DataFrame:
    """Return one row per vector and tile for ``num_tables`` tables from ``first_table``, partitioned and sorted by tile."""
    exploded = hashed.select(
        "*",
        posexplode(F.slice("buckets", first_table + 1, num_tables)).alias(
            "table", "bucket"
        ),
    )
    exploded = exploded.withColumn("table", F.col("table") + first_table)
    with_block_counts = join_lookup(exploded, oversized, "bucket", "left").fillna(
        {"blocks": 1}
    )

    block_pairs = with_block_counts.withColumn("own", pmod(xxhash64("node"), "blocks"))
    block_pairs = block_pairs.withColumn(
        "other", explode(sequence(lit(0), F.col("blocks") - 1))
    )
    tiles = pick(
        block_pairs,
        "bucket",
        "table",
        "node",
        "vector",
        "copies",
        length=length("vector"),
        low=least("own", "other"),
        high=greatest("own", "other"),
        earlier=F.slice("buckets", 1, F.col("table")),
        side=signum(F.col("own") - F.col("other")).cast("tinyint"),
    )
    return tiles.repartition(
        task_count(hashed.sparkSession), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY)


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each batch with the offsets of its complete tiles, carrying the last tile over to the next batch."""
    carryover = []
    for batch in batches:
        rows = pa.Table.from_batches([*carryover, batch])
        keys = np.stack([rows[name].to_numpy() for name in _TILE_KEY])
        offsets = np.append(0, 1 + np.flatnonzero(np.diff(keys).any(axis=0)))
        yield rows, offsets
        carryover = rows.slice(offsets[-1]).to_batches()
    if carryover:
        rows = pa.Table.from_batches(carryover)
        yield rows, np.array([0, len(rows)])


def _compare_within_tiles(tiles: DataFrame, threshold: float, dtype: type) -> DataFrame:
    """Compare vectors per tile, returning each linked ``node`` with its tile-local ``root`` and ``links`` count."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, offsets in _iter_complete_tiles(batches):
            nodes, copies, sides = (
                rows[name].to_numpy() for name in ("node", "copies", "side")
            )
            vectors = RaggedArray.of_bytes(rows["vector"])
            prior_buckets = RaggedArray.of_lists(rows["earlier"])
            results = []
            candidate_tiles = np.flatnonzero(np.diff(offsets) > 1)
            for start, stop in zip(
                offsets[candidate_tiles], offsets[candidate_tiles + 1]
            ):
                unit_vectors = _l2_normalize(
                    _slice_to_matrix(vectors, start, stop).view(dtype)
                )
                left, right = _find_new_links(
                    unit_vectors,
                    sides[start:stop],
                    _slice_to_matrix(prior_buckets, start, stop),
                    threshold,
                )
                if len(left):
                    results.append(
                        _summarize_links(
                            nodes[start:stop], copies[start:stop], left, right
                        )
                    )
            if results:
                yield pa.record_batch(
                    list(np.concatenate(results, axis=1)),
                    names=["node", "root", "links"],
                )

    return tiles.mapInArrow(compare_partition, "node bigint, root bigint, links bigint")


def _slice_to_matrix(rows: RaggedArray, start: int, stop: int) -> np.ndarray:
    return rows.values[rows.offsets[start] : rows.offsets[stop]].reshape(
        stop - start, -1
    )


def _find_new_links(
    unit_vectors: np.ndarray,
    sides: np.ndarray,
    prior_buckets: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's pairs that meet the threshold. A pair is emitted only for the first table where it collides."""
    left_indices = np.flatnonzero(sides <= 0)
    right_indices = np.flatnonzero(sides >= 0)
    row, col = np.divmod(
        np.flatnonzero(
            unit_vectors[left_indices] @ unit_vectors[right_indices].T >= threshold
        ),
        len(right_indices),
    )
    left = left_indices[row]
    right = right_indices[col]
    is_canonical = (left < right) | sides.any()
    left = left[is_canonical]
    right = right[is_canonical]
    for buckets in prior_buckets.T if len(left) else ():
        is_new = buckets[left] != buckets[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _summarize_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    # Each root must be the smallest node of its tree. Otherwise all edges of a large component would be
    # partitioned by that root, causing skew.
    order = np.argsort(nodes)
    rank = np.argsort(order)
    linked, roots = (order[ranks] for ranks in contract_edges(rank[left], rank[right]))
    return np.stack([nodes[linked], nodes[roots], link_counts[linked]])
