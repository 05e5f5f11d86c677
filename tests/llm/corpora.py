"""Builders for small test corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.tables import SCHEMAS
from tallymill.sources.literals import create_dataframe

SYLLABLES = {
    "north": ["ka", "ri", "sto", "ven", "ulk", "dri", "mo"],
    "south": ["pé", "lua", "zi", "ño", "bah", "que"],
}


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    """Generate synthetic text with ten words per sentence and five sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[n : n + 10]).capitalize() + "." for n in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 5]) for n in range(0, len(sentences), 5)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "two words",
    "12 345 ?!",
    "a\x00b c\x1fd e\x85f g\xa0h i j",
    "İSTANBUL ΟΔΟΣ Straße ÉCOLE J̌ é K",
    "😀 𝒳𝒴 日本語の文。",
    "it's <|endoftext|> DON'T... x=1,y.,z",
    "la " * 3000,
    "w" * 50_000,
    generate_text(99, 70_000),
]
CONFLICTING_COLUMN_NAMES = [
    "_key",
    "_finding",
    "_fields",
    "_language",
    "_place",
    "document",
    "row",
    "words",
    "hashes",
    "start",
    "count",
    "label",
    "draw",
    "size",
    "Score",
    "slot",
    "n_words",
    "fingerprint",
    "rank_0",
    "key_0",
    "odd.name",
]


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus with nulls in every document column, duplicate rows and IDs, and a very long text.

    It also has extra columns whose names collide with the operators' internal columns.
    """
    rows = [
        (n, generate_text(n, 60, language), language, f"s{n % 3}", 1)
        for n, language in enumerate([*SYLLABLES] * 8)
    ]
    rows += [
        rows[0],
        rows[0],
        (1, generate_text(50, 60_000), None, "s1", None),
        (None, generate_text(51, 60), "north", None, 1),
    ]
    rows += [
        (None, generate_text(52, 60), None, None, None),
        (30, None, "north", "s0", 0),
        (31, "", None, "s0", 0),
    ]
    docs = create_dataframe(spark, [*rows, (None,) * 5], SCHEMAS["documents"])
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_by_id(result: DataFrame) -> list:
    return sorted(result.collect(), key=lambda row: row.doc_id)
