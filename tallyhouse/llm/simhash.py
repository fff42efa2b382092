"""Near-duplicate text detection with SimHash.

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before comparison, so
identical copies share one trie entry. :mod:`tallyhouse.llm.hamming_trie` finds edges between the
distinct fingerprints, and each connected component forms a cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, xxhash64

from tallyhouse.functions.text import column
from tallyhouse.llm.components import with_components
from tallyhouse.llm.hamming_trie import find_hamming_links
from tallyhouse.llm.texts import encode_utf8, with_derived_columns
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime.scratch import materialize


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words, matching up to a Hamming distance of ``max_distance``."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def fingerprint(self, text: bytes) -> int:
        """Return a signed integer with the bits that are set in over half of the shingles' XXH64 hashes.

        ASCII letters are lowercased and every occurrence of a shingle counts. A text shorter than
        ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
        """
        words = text.lower().split()
        if not words:
            return 0
        shingles = map(
            b" ".join,
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
        )
        # Pack eight one-byte counters into each uint64, and sum in chunks of 255 to avoid overflow.
        packed_counters = (
            np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        )
        bit_counts = (
            np.add.reduceat(packed_counters, np.arange(0, len(hashes), 255))
            .view(np.uint8)
            .sum(axis=0)
        )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )


def with_fingerprints(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns plus a bigint ``fingerprint`` of the full text. Null is treated as empty."""

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        return [np.fromiter(map(simhash.fingerprint, encode_utf8(texts)), np.int64)]

    return with_derived_columns(
        docs, text, "fingerprint bigint", fingerprint_batch, keep
    )


def cluster_by_simhash(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Null, empty and blank texts all have fingerprint 0 and are clustered normally. Duplicate rows are
    preserved. Rows with null ids are clustered but never supply the ``component_id``, which is null
    if every id in the cluster is null. Other columns are ignored.
    """
    clustered = _assign_components(
        pick(docs, doc_id=column(doc_id), text=column(text)), simhash
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from :func:`cluster_by_simhash`.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by a hash of the
    text. Among rows with the same id and text, an arbitrary one is kept.
    """
    row_key = struct(
        isnull(column(doc_id)), column(doc_id).alias("id"), xxhash64(column(text))
    )
    clustered = _assign_components(
        pick(docs, doc_id=column(doc_id), text=column(text), identity=row_key), simhash
    )
    canonical_keys = materialize(
        clustered.groupBy("root").agg(F.min("identity").alias("identity")).drop("root")
    )
    canonical_rows = pick(docs, row=struct("*"), identity=row_key).join(
        canonical_keys, "identity", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return (
        canonical_rows.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def _assign_components(docs: DataFrame, simhash: SimHash) -> DataFrame:
    fingerprinted = materialize(
        with_fingerprints(docs, simhash, keep=["doc_id", "identity"])
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_hamming_links(distinct_fingerprints, simhash.max_distance)
    components = with_components(
        distinct_fingerprints.withColumnRenamed("fingerprint", "node"), edges
    )
    return join_lookup(
        fingerprinted,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
