"""A fastText-style document quality classifier (Joulin, Grave, Bojanowski and Mikolov, 2017).

Words, word bigrams and character n-grams are hashed into a learned embedding table. A document is
represented by its mean feature embedding, and a linear layer with softmax gives the label probabilities.
The model is trained with stochastic gradient descent on a bounded sample. Its size depends only on its
hyperparameters, so it can be sent to every task. Scoring uses the full text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tallyhouse.functions.text import column
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.texts import (
    EncodedWords,
    encode_utf8,
    hash_strings,
    slice_batches,
    mix_bits,
    with_derived_columns,
)
from tallyhouse.operators.frames import pick

_SPACE_BYTE = ord(" ")
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class HashedFeatures:
    """Feature buckets for a batch of texts: word features per distinct word and bigram features per text."""

    texts: RaggedArray
    of_words: RaggedArray
    of_pairs: RaggedArray

    def of_text(self, row: int) -> np.ndarray:
        return np.concatenate(
            [self.of_words.take(self.texts[row]).values, self.of_pairs[row]]
        )

    def averages(self, bucket_weights: np.ndarray) -> np.ndarray:
        """Return each text's mean feature weight, or 0 if it has no features. Each distinct word is summed once."""
        word_sums = self.of_words.holding(bucket_weights[self.of_words.values]).sums()
        sums = (
            self._per_text(word_sums)
            + self.of_pairs.holding(bucket_weights[self.of_pairs.values]).sums()
        )
        return sums / np.maximum(
            self._per_text(self.of_words.lengths) + self.of_pairs.lengths, 1
        )

    def _per_text(self, word_values: np.ndarray) -> np.ndarray:
        return self.texts.holding(word_values[self.texts.values]).sums()


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashes words, word bigrams and character n-grams into ``2 ** bucket_bits`` buckets.

    Character n-grams range in length from ``min_chars`` to ``max_chars``.
    """

    min_chars: int = 2
    max_chars: int = 3
    bucket_bits: int = 20

    def features(self, texts: pa.Array) -> HashedFeatures:
        words = EncodedWords.of(texts)
        vocab_hashes = hash_strings(words.spellings)
        token_hashes = vocab_hashes[words.texts.values]
        # A bigram hash is the difference of its word hashes, so all bigrams of identical words share an embedding.
        bigram_hashes = (token_hashes - np.roll(token_hashes, -1))[
            words.texts.remaining() > 0
        ]
        bigram_buckets = RaggedArray.of_lengths(
            self._buckets(bigram_hashes), np.maximum(words.texts.lengths - 1, 0)
        )
        return HashedFeatures(
            words.texts,
            self._word_features(words.spellings, vocab_hashes),
            bigram_buckets,
        )

    def _word_features(self, vocab: pa.Array, vocab_hashes: np.ndarray) -> RaggedArray:
        """Return the buckets for each word and its character n-grams, using a space as the boundary marker."""
        joined_words = b" ".join([b"", *encode_utf8(vocab), b""]).decode(
            errors="replace"
        )
        code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32)
        word_chars = RaggedArray(
            code_points[:-1], np.flatnonzero(code_points == _SPACE_BYTE)
        )
        char_hashes = mix_bits(np.pad(code_points, (0, self.max_chars)))
        chars_left = word_chars.remaining() + 2

        buckets = np.full(
            (len(chars_left), self.max_chars - self.min_chars + 2), -1, np.int32
        )
        buckets[word_chars.starts, -1] = self._buckets(vocab_hashes)
        ngram_hashes = np.zeros(len(chars_left), np.uint64)
        for size in range(1, self.max_chars + 1):
            ngram_hashes = (
                ngram_hashes * _GOLDEN_RATIO
                + char_hashes[size - 1 : size - 1 + len(chars_left)]
            )
            if size >= self.min_chars:
                buckets[:, size - self.min_chars] = np.where(
                    chars_left >= size, self._buckets(ngram_hashes), -1
                )
        ngram_sizes = range(self.min_chars, self.max_chars + 1)
        feature_counts = 1 + sum(
            np.maximum(word_chars.lengths + 2 - size, 0) for size in ngram_sizes
        )
        return RaggedArray.of_lengths(buckets[buckets >= 0], feature_counts)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * _GOLDEN_RATIO >> 64 - self.bucket_bits).astype(np.int32)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. The sample is capped at ``max_examples`` full texts and ``max_bytes`` in total.

    Small samples are trained for more than ``epochs`` epochs, to reach about ``min_steps`` steps.
    """

    max_examples: int = 4000
    max_bytes: int = 24 << 20
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 5000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained model with an embedding per feature bucket and ``output`` weights for labels 0 and 1."""

    subwords: SubwordFeaturizer
    embeddings: np.ndarray
    output: np.ndarray

    def margins(self) -> np.ndarray:
        """Return each bucket's log-odds for label 1. Averaging and the output layer are linear, so they commute."""
        return self.embeddings @ (self.output[1] - self.output[0])


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    featurizer: SubwordFeaturizer = SubwordFeaturizer(),
    training: Training = Training(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train a classifier on the documents in ``docs`` that are labeled 0 or 1 in ``labels``.

    Other labels, null ids and ids without a document are ignored. An id with conflicting labels is
    treated as 0, and duplicate rows count once. Sampling uses a hash of the id, so results are
    reproducible regardless of partitioning. With no training examples, the model scores every text 0.5.
    """
    texts = pick(docs, doc_id=column(doc_id), text=coalesce(column(text), lit("")))
    valid_labels = pick(labels, doc_id=column(doc_id), label=column(label)).filter(
        col("label").isin(0, 1)
    )
    examples = []
    for batch in slice_batches(
        _sample_training_examples(texts, valid_labels, training)
        .combine_chunks()
        .to_batches(),
        "text",
    ):
        features = featurizer.features(batch["text"])
        for row, target in enumerate(batch["label"].to_pylist()):
            buckets, counts = np.unique(features.of_text(row), return_counts=True)
            examples.append(
                (
                    buckets,
                    (counts / max(counts.sum(), 1)).astype(np.float32),
                    int(target),
                )
            )
    return QualityModel(
        featurizer, *_run_sgd(examples, 1 << featurizer.bucket_bits, training)
    )


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, training: Training
) -> pa.Table:
    """Sample examples by id and size, then collect only the selected texts."""
    hashed_texts = texts.withColumn("digest", xxhash64("text"))
    metadata = pick(hashed_texts, "doc_id", "digest", size=octet_length("text")).join(
        labels, "doc_id"
    )
    candidates = metadata.groupBy("doc_id", "digest", "size").agg(
        F.min("label").alias("label")
    )
    sampling_key = xxhash64(lit(training.seed), "doc_id")
    sample = (
        candidates.orderBy(sampling_key, "doc_id", "digest")
        .limit(training.max_examples)
        .toArrow()
    )

    remaining_bytes = training.max_bytes
    within_budget = []
    for size in sample["size"].to_pylist():
        within_budget.append(size <= remaining_bytes)
        remaining_bytes -= size if within_budget[-1] else 0
    selected = texts.sparkSession.createDataFrame(
        sample.filter(pa.array(within_budget, pa.bool_())), candidates.schema
    )
    examples = hashed_texts.join(broadcast(selected), ["doc_id", "digest"]).distinct()
    return examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("digest", "ascending")]
    )


def _run_sgd(
    examples: list[tuple], num_buckets: int, training: Training
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD, using one example per step and linear learning rate decay."""
    rng = np.random.default_rng(training.seed)
    # Unseen buckets stay zero and contribute nothing. The output layer is initialized randomly to break symmetry.
    embeddings = np.zeros((num_buckets, training.dimensions), np.float32)
    output_weights = rng.standard_normal((2, training.dimensions), np.float32)
    epochs = max(training.epochs, training.min_steps // max(len(examples), 1))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        features, frequencies, label = examples[example_index]
        feature_embeddings = embeddings.take(features, axis=0)
        doc_embedding = frequencies @ feature_embeddings
        logits = output_weights @ doc_embedding
        exp_logits = np.exp(logits - logits.max())
        gradient = exp_logits / exp_logits.sum()
        gradient[label] -= 1
        gradient *= training.learning_rate * (1 - step / len(order))
        feature_embeddings -= np.outer(frequencies, gradient @ output_weights)
        embeddings[features] = feature_embeddings
        output_weights -= np.outer(gradient, doc_embedding)
    return embeddings, output_weights


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from the full text alone.

    Null, empty and blank texts score 0.5. Each row is scored independently, including duplicates. The
    columns in ``keep`` (all by default) are passed through; an existing ``score`` column is replaced.
    """
    featurizer = model.subwords
    margins = model.margins()

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        # Compute the two-class softmax with tanh to avoid overflow.
        return [(1 + np.tanh(featurizer.features(texts).averages(margins) / 2)) / 2]

    return with_derived_columns(docs, text, "score double", score_batch, keep)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, *, text: str = "text"
) -> DataFrame:
    """Return the unmodified rows whose :func:`score_quality` score is at least ``threshold``."""
    scored = score_quality(
        pick(docs, row=struct("*"), text=column(text)), model, keep=["row"]
    )
    return scored.filter(col("score") >= threshold).select("row.*")
