"""Predefined queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    to_json,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.byte_bpe import round_trip
from tallyhouse.llm.corpus import CorpusFolder
from tallyhouse.llm.embedding_dedup import cluster_embeddings
from tallyhouse.llm.language_model import fit_language_model, score_texts
from tallyhouse.llm.mixing import with_copy_counts
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.simhash import cluster_by_simhash
from tallyhouse.llm.substrings import remove_duplicate_substrings
from tallyhouse.llm.texts import word_count
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.operators.frames import pick
from tallyhouse.runtime.scratch import materialize

CONTEXT_TOKENS = 2048


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    docs_with_size = pick(
        CorpusFolder(spark, data_dir).documents(), "doc_id", "text", n_bytes=n_bytes
    )
    counts = count_tokens(
        docs_with_size, corpus.load_word_tokenizer(), keep=["doc_id", "n_bytes"]
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    docs = CorpusFolder(spark, data_dir).documents()
    doc_sizes = materialize(
        pick(docs, "doc_id", "source", size=word_count(col("text")))
    )
    mix = with_copy_counts(
        doc_sizes, corpus.build_default_mix_plan(doc_sizes, col("size"))
    )
    sampled_words = col("size") * col("copies")
    return pick(
        mix,
        "doc_id",
        "size",
        "source_size",
        "target",
        taken=sampled_words,
        source="source",
        copies="copies",
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest document id in its near-duplicate cluster."""
    clustered = cluster_by_simhash(
        CorpusFolder(spark, data_dir).documents(), corpus.NEAR_DUPLICATE_SIMHASH
    )
    return clustered.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.95, its cluster, and whether to keep it."""
    clustered = cluster_embeddings(
        CorpusFolder(spark, data_dir).embeddings(), threshold=0.95
    )
    return clustered.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, from a classifier trained without held-out labels."""
    folder = CorpusFolder(spark, data_dir)
    docs = folder.documents()
    scored = score_quality(
        docs, corpus.train_quality_model(docs, folder.labels()), keep=["doc_id"]
    )
    predicted = (col("score") >= 0.5).cast("int")
    return pick(
        scored,
        "doc_id",
        held_out=corpus.is_quality_holdout(),
        score="score",
        predicted=predicted,
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized, along with a list of the pseudonyms."""
    docs = CorpusFolder(spark, data_dir).documents().select("doc_id", "text")
    pseudonymized = pseudonymize(
        docs, corpus.get_pseudonym_key(spark), report="pseudonyms"
    )
    return pseudonymized.withColumn("n_pseudonyms", size("pseudonyms").cast("bigint"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on all but the holdout set."""
    docs = CorpusFolder(spark, data_dir).documents()
    is_held_out = corpus.is_language_model_holdout()
    model = fit_language_model(docs.filter(~is_held_out))
    extra_columns = {
        "held_out": is_held_out,
        "train_tokens": lit(model.tokens).cast("bigint"),
    }
    scored = score_texts(docs, model).withColumns(extra_columns)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    round_tripped = round_trip(
        CorpusFolder(spark, data_dir).documents(),
        corpus.load_byte_tokenizer(),
        keep=["doc_id"],
    )
    return pick(
        round_tripped,
        "doc_id",
        n_tokens=size("token_ids").cast("bigint"),
        ids_sha256=sha2(btrim(to_json("token_ids"), lit("[]")), 256),
        decoded_sha256=sha2("decoded", 256),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return the removed spans and remaining text's digest."""
    deduplicated = remove_duplicate_substrings(
        CorpusFolder(spark, data_dir).documents(), window=50
    )
    return pick(
        deduplicated,
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256=sha2("text", 256),
        removed="removed",
    )
