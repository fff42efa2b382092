"""Readers for the corpus tables in a data folder, and the production settings applied to them."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm import mixing
from tallyhouse.llm.byte_bpe import ByteBpe
from tallyhouse.llm.quality import QualityModel, fit_quality_classifier
from tallyhouse.llm.simhash import SimHash
from tallyhouse.llm.token_counts import TokenCounter, load_token_counter
from tallyhouse.sources.data_folder import repartition_if_small

log = logging.getLogger(__name__)

NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, max_distance=2)

# Spark config that holds the pseudonymization key. Spark redacts configs with "secret" in their name.
PSEUDONYM_SECRET_CONF = "spark.tallyhouse.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "not a secret"


@dataclass(frozen=True)
class CorpusFolder:
    """Reader for the corpus tables in ``path``, each stored as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return repartition_if_small(
            self.spark.read.parquet(f"{self.path}/documents.parquet"), "doc_id"
        )

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
        return self.spark.read.parquet(f"{self.path}/embeddings.parquet")

    def labels(self) -> DataFrame:
        """Read the ``quality`` and ``toxic`` labels (0 or 1), which cover a subset of ``doc_id`` values."""
        return self.spark.read.parquet(f"{self.path}/labels.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    """Return a predicate for the third of document ids held out from quality classifier training."""
    return _in_fold(1, 3)


def is_language_model_holdout() -> Column:
    """Return a predicate for the seventh of document ids held out from language model training."""
    return _in_fold(2, 7)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return fit_quality_classifier(docs, labels.filter(~is_quality_holdout()))


def build_default_mix_plan(docs: DataFrame, size: Column) -> DataFrame:
    """Plan a mix of 150% of the corpus size, with round-robin weights 3, 1, 2 and at most two epochs per source."""
    weighted = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(docs, size), (3, 1, 2)
    )
    return mixing.plan_mix(weighted, share=1.5, max_repeats=2)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the configured key, or a publicly known default that lets anyone reverse the pseudonyms."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_SECRET_CONF,
        )
    return key or _INSECURE_DEFAULT_KEY


def _get_tokenizer_path(filename: str, folder: str | None) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise TallyhouseError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)


def load_word_tokenizer(folder: str | None = None) -> TokenCounter:
    return load_token_counter(_get_tokenizer_path("word_bpe_49k.json", folder))


def load_byte_tokenizer(folder: str | None = None) -> ByteBpe:
    return ByteBpe(_get_tokenizer_path("byte_bpe_multi_50k.tiktoken", folder))
