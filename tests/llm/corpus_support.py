"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwire.sources.tables import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "a",
    "It's 3.14, isn't it?!  We'll see…\n\n\tYES",
    "nul\x00byte \x1c\x85 no break  wide　space   x",
    "İstanbul. ΟΔΟΣ école ﬁn क़ि, 日本語。 \U0001f600\U0001f600",
    "<|endoftext|> <|ENDOFTEXT|>. ~ a~b </w>",
    "x" * 30_000,
    "ab " * 5_000,
    " leading and trailing   ",
]

# Names that collide with output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "version",
    "_id",
    "_result",
    "score",
    "kept",
    "start",
    "length",
    "node",
    "count",
    "odd.name",
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tra",
        "vé",
        "on",
        "ish",
        "ber",
        "du",
        "ña",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, word_count: int) -> str:
    sentences = []
    while word_count > 0:
        length = min(rng.randint(5, 18), word_count)
        sentences.append(
            " ".join(generate_words(rng, length)).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        word_count -= length
    return "".join(sentences).strip()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_literal_df(spark, list(rows), "doc_id bigint, text string")


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("the caller's").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
