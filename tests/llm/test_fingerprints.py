"""Tests comparing bottom-k sketches with exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from skyfurrow.llm.fingerprints import BottomK, from_hex, to_hex
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)

SKETCHES = BottomK()


def extract_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def test_fingerprint_estimates_shingle_counts_for_edge_cases(spark):
    docs = add_conflicting_columns(
        create_df(spark, make_edge_case_documents()), "Sketch", "distinct_shingles"
    )
    rows = (
        SKETCHES.fingerprint(docs)
        .withColumn("back", from_hex(to_hex("sketch")))
        .collect()
    )
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        expected = len(extract_shingles(row.text))
        assert row.sketch == sorted(set(row.sketch)) == row.back and row.row == "mine"
        assert len(row.sketch) == min(expected, SKETCHES.k)
        assert row.distinct_shingles == pytest.approx(
            expected, rel=0.25 * (expected >= SKETCHES.k)
        )
    assert SKETCHES.fingerprint(create_df(spark, [])).collect() == []


def test_resemblance_and_containment_estimates_are_within_tolerance(spark):
    words = generate_text(random.Random(4), 4000).split()
    bounds = [
        (0, 60, 20, 90),
        (0, 2000, 500, 2500),
        (0, 1000, 0, 3000),
        (0, 900, 2000, 2900),
    ]
    pairs = [
        (" ".join(words[a:b]), "\n".join(words[c:d]).upper()) for a, b, c, d in bounds
    ]
    pairs += [
        (None, ""),
        ("", "two words"),
        ("two words", ""),
        ("Two words", "two  WORDS"),
    ]
    sketches = spark.createDataFrame(pairs, "one string, other string").withColumns(
        {"a": SKETCHES.sketch("one"), "b": SKETCHES.sketch("other")}
    )
    estimate_columns = SKETCHES.resemblance("a", "b"), SKETCHES.containment("a", "b")
    estimates = sketches.select("one", "other", *estimate_columns)
    for text_a, text_b, resemblance, containment in estimates.collect():
        a, b = extract_shingles(text_a), extract_shingles(text_b)
        tolerance = 0.1 if len(a | b) > SKETCHES.k else 1e-12
        assert resemblance == pytest.approx(
            len(a & b) / len(a | b) if a | b else 1, abs=tolerance
        )
        assert containment == pytest.approx(
            len(a & b) / len(a) if a else 1, abs=tolerance
        )


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = generate_text(random.Random(5), 1000).split()
    rows = [("whole", " ".join(words)), (None, None)]
    rows += [
        ("parts", " ".join(words[start : start + 104])) for start in range(0, 1000, 100)
    ] * 2
    sketches = SKETCHES.fingerprint(
        spark.createDataFrame(rows, "hash string, text string")
    )
    merged = dict(SKETCHES.merge_groups(sketches, ["hash"]).collect())
    assert merged["parts"] == merged["whole"] and merged[None] == []

    half_sketches = (
        SKETCHES.sketch(F.lit(" ".join(half))) for half in (words[:504], words[500:])
    )
    assert (
        spark.range(1).select(SKETCHES.merge(*half_sketches)).first()[0]
        == merged["whole"]
    )
