"""A small edge-case corpus. All content, including PII and low-quality text, is synthetic test data."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.frames import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  padded   and\n\nbroken \t lines  ",
    "no break em line\x1cunit\x85next\x00nul",
    "İstanbul ΟΔΥΣΣΕΥΣ Straße ǅ J̌ é Å ﬁ µ ÿ",
    "don't we'll I'M 'tis ''s !'re 12345 ½ ٣",
    "<|endoftext|>a<|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "汉字没有空格 한국어 Привет 👩‍👩‍👧 🇱🇺",
    "a꟎a 1\U00011de01 \U000323b0!",
    "a" * 3001,
    "ab" * 700 + "=" * 999 + " " * 300,
    "Again " * 400,
    "write to ann.lee7@mail.example.org or call +1 (202) 555-0143, card 4111111111111111",
]


def generate_prose(rng: random.Random, num_words: int) -> str:
    syllables = ["an", "the", "ri", "ou", "ment", "é", "sch", "lo", "ti", "er"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def generate_low_quality_text(rng: random.Random, num_words: int) -> str:
    words = generate_prose(rng, num_words).split()
    return rng.choice(
        [
            " | ".join(words),
            "$$$ ".join(words),
            "!! ".join(words).upper(),
            f"{words[0]} " * num_words,
        ]
    )


def make_edge_case_documents() -> list[dict]:
    rng = random.Random(7)
    passage = generate_prose(rng, 70)
    original = generate_prose(rng, 900).split()
    near_duplicates = [
        " ".join([*original[:i], "changed", *original[i + 1 :]])
        for i in range(0, 900, 60)
    ]
    overlapping = [
        f"{generate_prose(rng, rng.randint(0, 60))} {passage} {generate_prose(rng, suffix_len)}"
        for suffix_len in range(12)
    ]
    boundary_cases = [
        " ".join(passage.split()[:num_words]) for num_words in (49, 50, 51)
    ] + [f"{passage} gap {passage}"]
    high_quality = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *overlapping,
        *boundary_cases,
        generate_prose(rng, 60_000),
    ]
    high_quality += [generate_prose(rng, 80)] * 40 + [
        generate_prose(rng, rng.randint(1, 200)) for _ in range(60)
    ]
    labeled = [(text, 1) for text in high_quality] + [
        (generate_low_quality_text(rng, 90), 0) for _ in range(60)
    ]
    ids = rng.sample([*range(-20, 400), 1 << 40, (1 << 63) - 1], len(labeled))
    sources = ["big"] * 6 + ["Big", "b", "é", "\U0001f600", "Ａ", "", None]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": rng.choice(sources),
            "n_chars": 0,
            "quality": label,
        }
        for doc_id, (text, label) in zip(ids, labeled, strict=True)
    ]


def make_edge_case_vectors() -> list[list[float | None] | None]:
    rng = np.random.default_rng(3)
    unrelated = rng.standard_normal((60, 24))
    dense_cluster = unrelated[0] + 0.05 * rng.standard_normal((50, 24))
    chain = [
        np.cos(angle) * unrelated[1] + np.sin(angle) * unrelated[2]
        for angle in np.arange(0, 1.5, 0.2)
    ]
    invalid = [
        None,
        [],
        [0.0] * 24,
        [0.0] * 24,
        [None] + [1.0] * 23,
        [np.nan] * 24,
        [-np.inf] + [1.0] * 23,
    ]
    extreme = [
        [1e30, 2e30],
        [1e-30, 2e-30],
        [0.0, 5.0],
        [-0.0, 5.0],
        [-1.0, -2.0],
        [1.0, 2.0, 0.0],
    ]
    valid = [*unrelated, *dense_cluster, *chain, *[unrelated[3]] * 30, 7 * unrelated[3]]
    return [*(vector.tolist() for vector in valid), *invalid, *extreme]


def make_edge_case_df(spark: SparkSession, with_rows: bool = True) -> DataFrame:
    """Build documents with null and duplicate ids, plus columns that collide with the operators' internal names."""
    rows = [
        (None, "a b c", None),
        (1, "a b c", None),
        (1, "a b c", None),
        (2, "a b c", "s"),
        (3, None, None),
    ]
    colliding_names = "row identity node fingerprint Score found copies rate N_Tokens token_ids decoded key hashes _0 a.b"
    docs = frame(
        spark, "doc_id bigint, text string, source string", rows if with_rows else []
    )
    return docs.selectExpr(
        "*", *[f"'x' AS `{name}`" for name in colliding_names.split()]
    )


def write_edge_case_corpus(output_dir: Path) -> str:
    rows = pa.Table.from_pylist(make_edge_case_documents())
    vectors = make_edge_case_vectors()
    documents = rows.drop_columns("quality").set_column(
        2, "lang", rows["lang"].cast(pa.string())
    )
    ids = random.Random(1).sample(range(1000), len(vectors))
    embeddings = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    tables = {
        "documents": documents,
        "labels": rows.select(["doc_id", "quality"]),
        "embeddings": embeddings,
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
