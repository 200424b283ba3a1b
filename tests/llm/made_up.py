"""Synthetic texts and corpora for the tests."""

import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.llm.corpus import SCHEMAS

# Column names that the operators use internally.
CLASHING_COLUMNS = "key_id key_hash record bucket size bytes node root score start weight times digest host part label".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase + "é", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def make_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_replacements),
        words(num_replacements, 10**6 + seed),
    ):
        tokens[index] = word
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(records, SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CLASHING_COLUMNS, "with.dot"]}
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and IDs, and extreme IDs."""
    shared_text = make_text(90, 1)
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n", "web"),
        (None, make_text(60, 2), "books"),
        (None, make_text(70, 3), None),
        (None, None, None),
        (4, shared_text, "books"),
        (4, shared_text, "books"),
        (4, make_text(50, 4), "web"),
        (0, shared_text + " " + make_text(40, 5), "code"),
        (-(2**63), "😀 " * 80 + "漢字" * 90, "web"),
        (2**63 - 1, "a" * 700, "Web"),
        (5, make_text(60_000, 6) + " " + shared_text, "web"),
        (6, "one\x00two", ""),
    ]
