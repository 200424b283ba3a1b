from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from odograph.llm.fuzzy_hashing import (
    edit_distance,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.made_up import replace_random_words, make_text


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_dynamic_programming(first, second):
    row = list(range(len(second) + 1))
    for prefix_length, a in enumerate(first, 1):
        previous_row, row = row, [prefix_length]
        for column, b in enumerate(second):
            row.append(
                previous_row[column]
                if a == b
                else 1 + min(row[-1], previous_row[column + 1])
            )
    assert edit_distance(first, second) == row[-1]


def test_fingerprint_depends_only_on_text(any_docs):
    fingerprints = any_docs.union(any_docs.repartition(3)).select(
        "text", fingerprint("text").alias("print")
    )
    rows = fingerprints.withColumn(
        "own", fingerprint_similarity("print", "print")
    ).collect()
    assert len({(row.text or "", row.print) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert all(
        row.own == 1 and len(row.print) < 210 and (row.print == "3::") == (not row.text)
        for row in rows
    )


def test_similarity_decreases_with_fraction_of_text_changed(spark):
    pairs = []
    for seed, num_words in enumerate([150, 400, 1000, 3000, 20_000] * 4):
        text = make_text(num_words, seed)
        unrelated_text = make_text(num_words, 100 + seed)
        pairs += [
            ("shifted", text, "inserted at the start " + text),
            ("touched", text, replace_random_words(text, 3, seed)),
            (
                "tail",
                text,
                text[: len(text) * 2 // 3] + unrelated_text[: len(text) // 3],
            ),
            ("cut", text, text[: len(text) * 2 // 3]),
            ("other", text, unrelated_text),
        ]
    df = spark.createDataFrame(pairs, "kind string, a string, b string")
    a, b = fingerprint("a"), fingerprint("b")
    scores = df.select(
        "kind",
        fingerprint_similarity(a, b),
        fingerprint_similarity(b, a),
        fingerprint_similarity(a, F.lit(None).cast("string")),
    ).collect()
    bounds = {
        "shifted": (0.9, 1),
        "touched": (0.8, 1),
        "tail": (0.5, 0.85),
        "cut": (0.6, 0.9),
        "other": (0, 0),
    }
    for kind, score, reverse_score, null_score in scores:
        assert (
            bounds[kind][0] <= score <= bounds[kind][1]
            and score == reverse_score
            and null_score is None
        )


def test_repetitive_prefix_does_not_dominate_similarity(spark):
    texts = []
    for seed in range(60):
        prefix, text = f"{make_text(12, seed)[:39]}\n" * 200, make_text(700, 100 + seed)
        texts.append(
            [
                prefix + suffix
                for suffix in (
                    text,
                    text,
                    replace_random_words(text, 1, seed),
                    make_text(700, 200 + seed),
                )
            ]
        )
    df = spark.createDataFrame(
        texts, "text string, same string, touched string, other string"
    )
    score_columns = (
        fingerprint_similarity(fingerprint("text"), fingerprint(name))
        for name in df.columns[1:]
    )
    for text_fingerprint, identical_score, edited_score, unrelated_score in df.select(
        fingerprint("text"), *score_columns
    ).collect():
        assert (
            len(text_fingerprint) < 210
            and identical_score == 1
            and edited_score > 0.8
            and unrelated_score < 0.5
        )
