"""Convert raw documents to training token ids: filter, deduplicate, pseudonymize, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns, regardless of their names, and empty input produces empty output.
Intermediate results are written as Parquet to shared storage, so losing an executor only requires a retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import corpus
from tallyhouse.llm.byte_bpe import encode_texts
from tallyhouse.llm.mixing import mix_corpus
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.texts import word_count
from tallyhouse.runtime.scratch import new_scratch_path, scratch_scope, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Documents with null or blank text are kept."""
    return filter_by_quality(
        docs,
        corpus.train_quality_model(docs, corpus.CorpusFolder(spark, sf_dir).labels()),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near duplicates. Null and blank texts form one group."""
    return drop_near_duplicates(docs, corpus.NEAR_DUPLICATE_SIMHASH)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and update ``n_chars`` to match the text. Nulls are preserved."""
    return pseudonymize(docs, corpus.get_pseudonym_key(spark), length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Copies share an id."""
    return mix_corpus(
        docs, corpus.build_default_mix_plan(docs, word_count(docs["text"]))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, ``n_tokens``, id, language and source. Null text yields no tokens."""
    encoded_df = encode_texts(
        docs, corpus.load_byte_tokenizer(), keep=["doc_id", "lang", "source"]
    )
    return encoded_df.selectExpr("*", "CAST(size(token_ids) AS bigint) AS n_tokens")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_pseudonyms", hide_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in a data folder and return the final stage's output.

    Each stage's output is written under its name in ``out_dir``, which defaults to a scratch folder.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = corpus.CorpusFolder(spark, sf_dir).documents()
    for name, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{out_dir}/{name}").rows
    return docs
