"""Train an n-gram language model on a full corpus and score texts with it.

The model uses interpolated absolute discounting (Ney, Essen and Kneser, 1994) over add-one unigrams::

    P(w | h) = max(c(h w) - D, 0) / c(h)  +  D * successors(h) / c(h) * P(w | h without its first word)
    P(w)     = (c(w) + 1) / (N + V + 1)

N-grams are not pruned, so the model grows with the corpus and is never broadcast. It is sharded by
the hash of each n-gram's first two words, with one :mod:`tallyhouse.llm.ngram_trie` file per shard.
Scoring shuffles each text block's n-grams to the tasks that memory-map those files, then joins the
quantised probabilities back to the block. When a frequent bigram would skew its shard, its n-grams
are distributed across all tasks instead, for both counting and lookup.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.text import column
from tallyhouse.llm import vocabulary
from tallyhouse.llm.ngram_trie import NgramTrie, Smoothing
from tallyhouse.llm.parcels import (
    ShardPacker,
    group_by_shard,
    compute_shard_count,
    unpack_varints,
    write_large_intermediate,
)
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.texts import slice_batches, mix_bits
from tallyhouse.llm.vocabulary import TokenBlock, iter_rows, get_shard_for_id
from tallyhouse.operators.frames import pick, union_all
from tallyhouse.runtime.scratch import new_scratch_path, scratch_scope
from tallyhouse.runtime.session import task_count
from tallyhouse.runtime.storage import StoragePath

_NGRAM_SCHEMA = "shard int, grams binary"
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A model stored in ``folder``, trained on ``tokens`` (N) tokens with a vocabulary size of ``types`` (V)."""

    folder: str
    order: int
    discount: float
    tokens: int
    types: int
    shards: int

    @property
    def smoothing(self) -> Smoothing:
        return Smoothing(self.discount, self.tokens)

    def trie_file(self, shard: int) -> str:
        return f"{self.folder}/tries/{shard}.arrow"

    def shard_of(self, ngrams: np.ndarray, prefix_length: int = 2) -> np.ndarray:
        """Return the shard id of each n-gram by hashing its first ``prefix_length`` words."""
        key = ngrams[:, 0].astype(np.uint64)
        for pos in range(1, prefix_length):
            key = mix_bits((key << 32 | key >> 32) + ngrams[:, pos].view(np.uint64))
        return (key >> 32).view(np.int64) * self.shards >> 32

    def is_crowded(self, shard_sizes: np.ndarray, block_size: int) -> np.ndarray:
        """Flag skewed shards, which receive far more of a block's n-grams than the average shard."""
        return shard_sizes > 4 * block_size / self.shards + 16


def fit_language_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    discount: float = 0.75,
    text: str = "text",
) -> LanguageModel:
    """Train on the full text of every row and write the model to a new ``folder`` or a scratch folder.

    Each text is tokenized into words, with A to Z lowercased, plus one end token. Null texts are
    treated as empty, and duplicate rows count each time. Tasks access the folder through ``pyarrow.fs``.
    """
    spark = docs.sparkSession
    model_path = StoragePath(spark, folder or new_scratch_path(spark, "language-model"))
    if order < 2 or not 0 < discount < 1 or model_path.exists():
        raise TallyhouseError(
            "a language model needs an order of 2 or more, a discount below 1 and a new folder"
        )

    with scratch_scope(spark):
        counts_path = new_scratch_path(spark, "words")
        encoded_path = new_scratch_path(spark, "blocks")
        with scratch_scope(spark):
            blocks = vocabulary.write_blocks(pick(docs, key=lit(0), text=column(text)))
            num_shards = compute_shard_count(spark, blocks.figures["tokens"])
            vocab_size = coalesce(F.sum(size("counts")), lit(0))
            word_counts = write_large_intermediate(
                vocabulary.count_words(blocks.rows, num_shards),
                counts_path,
                types=vocab_size,
            )
            entries = vocabulary.look_up(blocks.rows, word_counts.rows, num_shards)
            encoded = write_large_intermediate(
                vocabulary.with_vocabulary_entries(blocks.rows, entries), encoded_path
            ).rows
        model = LanguageModel(
            model_path.qualified(),
            order,
            discount,
            shards=num_shards,
            **blocks.figures,
            **word_counts.figures,
        )
        successor_counts = _build_tries(_count_ngrams(encoded, model), model)
        write_large_intermediate(
            vocabulary.with_successor_counts(
                word_counts.rows, successor_counts, num_shards
            ),
            f"{model.folder}/vocabulary",
        )
    StoragePath(spark, f"{model.folder}/model.json").publish_text(
        json.dumps(asdict(model))
    )
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    metadata = json.loads(StoragePath(spark, f"{folder}/model.json").read_text())
    return LanguageModel(
        **metadata | {"folder": StoragePath(spark, folder).qualified()}
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities
    of the full text for each row: ``base_score`` from the exact unigrams and ``score`` from the model.

    A null or blank text contains only the end token. All out-of-vocabulary words share one unigram.
    Rows are scored independently, so ids may be null or duplicated. Other columns are ignored.
    """
    texts = pick(docs, key=column(doc_id), text=column(text))
    encoded = _encode_blocks(texts, model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            scores = _score_block(
                TokenBlock.of_row(row),
                RaggedArray.of_bytes(row["codes"].flatten()).values,
                model,
            )
            yield pa.record_batch({"doc_id": row["keys"].flatten(), **scores})

    sorted_codes = sort_array(collect_list(struct("shard", "codes")))["codes"]
    codes = (
        write_large_intermediate(_look_up_ngrams(encoded, model))
        .rows.groupBy("block")
        .agg(sorted_codes.alias("codes"))
    )
    schema = StructType(
        [
            *texts.select(col("key").alias("doc_id")).schema,
            *StructType.fromDDL(_SCORE_SCHEMA),
        ]
    )
    return encoded.join(codes.hint("merge"), "block").mapInArrow(
        score_partition, schema.toNullable()
    )


def _encode_blocks(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Encode texts as blocks of the model's word ids.

    The model also takes up disk space, so each step deletes the previous step's intermediate files.
    """
    spark = texts.sparkSession
    vocab_df = spark.read.schema(vocabulary.VOCABULARY_SCHEMA).parquet(
        f"{model.folder}/vocabulary"
    )
    encoded_path = new_scratch_path(spark, "blocks")
    with scratch_scope(spark):
        entries_path = new_scratch_path(spark, "entries")
        tokens_path = new_scratch_path(spark, "tokens")
        with scratch_scope(spark):
            blocks = vocabulary.write_blocks(texts).rows
            entries = write_large_intermediate(
                vocabulary.look_up(blocks, vocab_df, model.shards), entries_path
            ).rows
            tokens = write_large_intermediate(
                vocabulary.drop_word_strings(blocks), tokens_path
            ).rows
        return write_large_intermediate(
            vocabulary.with_vocabulary_entries(tokens, entries), encoded_path
        ).rows


def _extract_block_ngrams(block: TokenBlock, order: int) -> np.ndarray:
    """Return one n-gram of ids per token, starting at the previous token and padded with 0.

    The end token also serves as the start-of-text token.
    """
    return _build_sliding_windows(
        block.texts.holding(block.ids.take(block.texts.values)), order
    )


def _build_sliding_windows(texts: RaggedArray, order: int) -> np.ndarray:
    ngrams = np.column_stack([np.roll(texts.values, 1 - pos) for pos in range(order)])
    for end_offset in range(1, order - 1):
        ngrams[
            texts.ends[texts.lengths >= end_offset] - end_offset, end_offset + 1 :
        ] = 0
    return ngrams


def _count_block_ngrams(block: TokenBlock, mask: np.ndarray, order: int) -> np.ndarray:
    """Return the block's distinct n-grams selected by ``mask``, with counts in the last column.

    A block has few distinct words regardless of vocabulary size, so a short n-gram of block-local ids
    can be packed into one integer. Sorting those integers is much faster than grouping rows.
    """
    ids = np.append(0, block.ids)
    ngrams = _build_sliding_windows(
        block.texts.holding(block.texts.values + 1), order
    ).compress(mask, axis=0)
    id_bits = len(block.ids).bit_length()
    if id_bits * order > 63:
        return _sum_ngram_counts(ids[ngrams], np.ones(len(ngrams), np.int64))
    shifts = range(id_bits * (order - 1), -1, -id_bits)
    keys, counts = np.unique(
        sum(words << shift for words, shift in zip(ngrams.T, shifts)),
        return_counts=True,
    )
    return np.column_stack(
        [*(ids.take(keys >> shift & (1 << id_bits) - 1) for shift in shifts), counts]
    )


def _sum_ngram_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the distinct n-grams, with total counts in the last column."""
    key_columns = [str(pos) for pos in range(ngrams.shape[1])]
    table = pa.table([*ngrams.T, counts], names=[*key_columns, "n"])
    totals = table.group_by(key_columns, use_threads=False).aggregate([("n", "sum")])
    return np.column_stack(
        [totals[name].to_numpy() for name in (*key_columns, "n_sum")]
    )


def _pack_ngrams_by_shard(records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    packer = ShardPacker(shard_ids)
    return pa.record_batch({"shard": packer.shards, "grams": packer.varints(records)})


def _count_ngrams(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Return n-gram counts packed by shard. Skewed n-grams are first pre-aggregated by their full hash."""

    def count_per_block(skewed: bool) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_rows(batches):
                block = TokenBlock.of_row(row)
                shard_ids = model.shard_of(_extract_block_ngrams(block, 2))
                mask = (
                    model.is_crowded(np.bincount(shard_ids), len(shard_ids)) == skewed
                ).take(shard_ids)
                if mask.any():
                    records = _count_block_ngrams(block, mask, model.order)
                    yield _pack_ngrams_by_shard(
                        records, model.shard_of(records, model.order if skewed else 2)
                    )

        return encoded.drop("keys").mapInArrow(count_partition, _NGRAM_SCHEMA)

    def pre_aggregate(packed_rows: pa.Table) -> pa.Table:
        partial_counts = unpack_varints(packed_rows["grams"]).reshape(
            -1, model.order + 1
        )
        records = _sum_ngram_counts(partial_counts[:, :-1], partial_counts[:, -1])
        return pa.table(_pack_ngrams_by_shard(records, model.shard_of(records)))

    skewed_counts = group_by_shard(count_per_block(skewed=True)).applyInArrow(
        pre_aggregate, _NGRAM_SCHEMA
    )
    all_shards = encoded.sparkSession.range(model.shards, numPartitions=1)
    return union_all(
        [
            count_per_block(skewed=False),
            skewed_counts,
            pick(all_shards, shard=col("id").cast("int")),
        ]
    )


def _build_tries(ngram_counts: DataFrame, model: LanguageModel) -> DataFrame:
    """Write each shard's trie and return its partial successor counts for the vocabulary."""

    def build_shard_trie(packed_rows: pa.Table) -> pa.Table:
        records = unpack_varints(packed_rows["grams"]).reshape(-1, model.order + 1)
        trie = NgramTrie.build(records[:, :-1], records[:, -1], model.smoothing)
        trie.save(model.trie_file(packed_rows["shard"][0].as_py()))
        ids, successor_counts = trie.first_words()
        packer = ShardPacker(get_shard_for_id(ids, model.shards))
        return pa.table(
            {
                "shard": packer.shards,
                "pairs": packer.varints(np.column_stack([ids, successor_counts])),
            }
        )

    return group_by_shard(ngram_counts).applyInArrow(
        build_shard_trie, "shard int, pairs binary"
    )


def _look_up_ngrams(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the n-gram probability ``codes`` for each block and shard, preserving order within the block."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            ngrams = _extract_block_ngrams(TokenBlock.of_row(row), model.order)
            packer = ShardPacker(model.shard_of(ngrams))
            yield pa.record_batch(
                {
                    "shard": packer.shards,
                    "grams": packer.varints(ngrams),
                    "block": pa.repeat(row["block"][0], len(packer)),
                    "crowded": model.is_crowded(np.diff(packer.offsets), len(ngrams)),
                }
            )

    def look_up_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = trie = None
        for batch in slice_batches(batches, "grams"):
            shard_ids = batch["shard"].to_numpy()
            for start, stop in pairwise(
                np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
            ):
                if shard_ids[start] != current_shard:
                    current_shard = shard_ids[start]
                    trie = NgramTrie.open(model.trie_file(shard_ids[start]))
                packed_rows = batch.slice(start, stop - start)
                codes = trie.look_up(
                    unpack_varints(packed_rows["grams"]).reshape(-1, model.order)
                )
                ngram_bytes = RaggedArray.of_bytes(packed_rows["grams"])
                sizes = (
                    ngram_bytes.holding(ngram_bytes.values < 128).sums()
                    // model.order
                    * codes.shape[1]
                )
                packed_codes = RaggedArray.of_lengths(codes.ravel(), sizes).to_binary()
                yield packed_rows.select(["block", "shard"]).append_column(
                    "codes", packed_codes
                )

    num_partitions = task_count(encoded.sparkSession)
    partition_id = when(
        col("crowded"), pmod(F.hash("block", "shard"), lit(num_partitions))
    ).otherwise(col("shard"))
    requests = encoded.drop("keys").mapInArrow(
        build_requests, f"{_NGRAM_SCHEMA}, block bigint, crowded boolean"
    )
    sorted_requests = requests.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shard")
    return sorted_requests.mapInArrow(
        look_up_codes, "block bigint, shard int, codes binary"
    )


def _score_block(
    block: TokenBlock, packed_codes: np.ndarray, model: LanguageModel
) -> dict[str, np.ndarray]:
    texts = block.texts
    prev_tokens = np.roll(block.texts.values, 1)
    inverse_order = np.empty_like(prev_tokens)
    inverse_order[
        ShardPacker(model.shard_of(_extract_block_ngrams(block, 2))).order
    ] = np.arange(len(prev_tokens))
    codes = packed_codes.reshape(len(prev_tokens), 2 * model.order - 3).take(
        inverse_order, axis=0
    )

    def decode_probs(column_index: int, lag: int) -> np.ndarray:
        return model.smoothing.probabilities(np.roll(codes[:, column_index], lag))

    clipped_counts = np.maximum(block.counts, 1)
    unigram = (block.counts + 1) / (model.tokens + model.types + 1)
    backoff = np.where(
        block.counts > 0, model.discount * block.successors / clipped_counts, 1.0
    )
    probs = (
        decode_probs(0, 0) * (model.tokens / clipped_counts)[prev_tokens]
        + backoff[prev_tokens] * unigram[texts.values]
    )
    for lag in range(1, model.order - 1):
        probs = decode_probs(2 * lag, lag) + decode_probs(2 * lag - 1, lag) * probs
    return {
        "n_tokens": texts.lengths,
        "n_known": texts.holding((block.counts > 0)[texts.values]).sums(),
        "base_score": texts.holding(np.log10(unigram)[texts.values]).sums(),
        "score": texts.holding(np.log10(np.minimum(probs, 1.0))).sums(),
    }
