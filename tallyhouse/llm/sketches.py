"""Bottom-k document sketches using only built-in Spark functions.

A sketch is the sorted array of a text's ``k`` smallest distinct shingle hashes, which is a uniform
sample of its shingles. Sketches can be merged to obtain the sketch of a union. A sketch with fewer
than ``k`` hashes contains every shingle hash, so estimates from such sketches are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.text import column
from tallyhouse.llm.expressions import let
from tallyhouse.llm.texts import split_words
from tallyhouse.operators.frames import pick
from tallyhouse.operators.numbering import top_n_per_group

_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class BottomKSketch:
    """Column expressions for sketches of ``k`` hashes over shingles of ``shingle_words`` words.

    Expressions are evaluated per row, so duplicate rows and other columns have no effect. Null, empty
    and blank texts produce an empty sketch. A text shorter than ``shingle_words`` words forms one shingle.
    """

    k: int = 64
    shingle_words: int = 5

    def sketch(self, text: Column) -> Column:
        def hash_shingles(words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
            )
            hashes = transform(
                starts,
                lambda start: xxhash64(F.slice(words, start, self.shingle_words)),
            )
            return when(size(words) > 0, hashes).otherwise(array())

        return let(let(split_words(text), hash_shingles), self._bottom_of_many)

    def _bottom(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)

    def _bottom_of_many(self, hashes: Column) -> Column:
        """Prefilter to roughly the ``2k`` smallest hashes, falling back to a full sort if too few remain."""
        threshold = (
            least(2.0 * self.k / (size(hashes) + 1), lit(0.999)) - 0.5
        ) * 2.0**64
        candidate = let(
            threshold.cast("bigint"),
            lambda bound: self._bottom(F.filter(hashes, lambda h: h <= bound)),
        )
        return let(
            candidate,
            lambda sketch: when(size(sketch) == self.k, sketch).otherwise(
                self._bottom(hashes)
            ),
        )

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into a sketch of the union of their shingles.

        The result equals the sketch of the full text if its chunks overlap by ``shingle_words - 1`` words.
        """
        return self._bottom(concat(*sketches))

    def merge_by(
        self, df: DataFrame, key: Sequence[str], sketch: str = "sketch"
    ) -> DataFrame:
        """Group rows by ``key`` and :meth:`merge` their sketches. Null keys are grouped like any other.

        Each task emits only its ``k`` smallest hashes per key, so groups can be arbitrarily large.
        """
        hashes = pick(
            df, key=struct(*map(column, key)), hash=explode_outer(column(sketch))
        ).distinct()
        bottom_k = top_n_per_group(
            hashes, ["key"], [asc_nulls_last("hash")], self.k, "place"
        )
        merged = bottom_k.groupBy("key").agg(
            sort_array(collect_list("hash")).alias("merged")
        )
        return merged.select("key.*", col("merged").alias(sketch))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets. Two empty texts have similarity 1."""
        return self._shared_among(array_union(left, right), left, right)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

        Returns 1 if ``query`` is empty, and null if it is so much smaller that none of its hashes are comparable.
        """
        return self._shared_among(query, query, reference)

    def _shared_among(self, hashes: Column, left: Column, right: Column) -> Column:
        """Return the fraction of comparable ``hashes`` present in both sketches.

        A full sketch only determines membership up to its largest hash, so larger hashes are excluded.
        """
        threshold = least(get(left, self.k - 1), get(right, self.k - 1), lit(_MAX_HASH))
        sample_size = let(
            threshold, lambda bound: size(F.filter(hashes, lambda h: h <= bound))
        )
        return when(size(hashes) == 0, 1.0).otherwise(
            try_divide(size(array_intersect(left, right)), sample_size)
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the distinct shingle count, based on the k-th smallest hash."""
        normalized_kth_hash = get(sketch, self.k - 1) / 2.0**64 + 0.5
        return coalesce(try_divide(lit(self.k - 1), normalized_kth_hash), size(sketch))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))
