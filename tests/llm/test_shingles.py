"""Test the near-duplicate candidate prefilter against brute-force shingle counts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyfurrow.llm import shingles as screen
from tests.llm.corpus import make_document, create_df, generate_text
from tests.llm.test_jaccard import shingles
from tests.support import session_settings


def screen_texts(spark, texts: list[str]):
    """Run the prefilter, keying each text by the index of its first occurrence."""
    docs = create_df(spark, [make_document(texts.index(text), text) for text in texts])
    return screen.find_overlapping_texts(
        docs.withColumn("text_key", F.col("doc_id")), 5, 75
    )


@pytest.mark.parametrize("text_at_once", [500, 1 << 20])
def test_result_is_independent_of_bucket_count_and_task_count_is_bounded(
    spark, monkeypatch, text_at_once
):
    rng = random.Random(21)
    passage = generate_text(rng, 60)
    texts = [f"{passage} {generate_text(rng, n)}" for n in range(1, 60)] + [
        generate_text(rng, 80),
        "",
        "two words",
    ]
    doc_frequencies = Counter(shingle for text in texts for shingle in shingles(text))
    expected = [
        key
        for key, text_shingles in enumerate(map(shingles, texts))
        if text_shingles
        and 100 * sum(doc_frequencies[shingle] > 1 for shingle in text_shingles)
        >= 75 * len(text_shingles)
    ]
    assert 10 < len(expected) < 50

    monkeypatch.setattr(screen, "_TEXT_AT_ONCE", text_at_once)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        candidates = (
            screen_texts(spark, texts)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.text_key for row in candidates) == expected
    assert len({row.task for row in candidates}) <= 16


def test_shared_passage_is_counted_once_across_duplicates(spark, monkeypatch):
    rng = random.Random(22)
    passage = generate_text(rng, 20)
    duplicated_text, other_text = (
        f"{passage} {generate_text(rng, 80)}" for _ in range(2)
    )
    monkeypatch.setattr(screen, "_TEXT_AT_ONCE", 2000)
    assert screen_texts(spark, [duplicated_text] * 30 + [other_text]).collect() == []
