"""Test that source mixing computes exact targets and samples as a full per-source sort would."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from skyfurrow.llm import mixing
from tests.llm.corpus import (
    make_document,
    create_df,
    make_edge_case_documents,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows


def create_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_sample_is_prefix_of_pareto_order(spark, at_any_scale):
    rng = random.Random(3)
    rows = [
        make_document(n, "w " * rng.randint(1, 40), source="big") for n in range(1500)
    ]
    rows += [
        make_document(-n, "w " * 10, source=name)
        for n in range(1, 11)
        for name in ("small", "none")
    ]
    importance = F.col("doc_id") % 3 * 2 + 1
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    docs = create_df(spark, rows).withColumn("draw", uniform_draw)
    weights_df = create_weights_df(spark, big=1.0, small=1.0, absent=5.0)
    plan = mixing.plan_mix(
        docs, weights_df, budget=1.3, importance=importance, seed=7
    ).collect()

    assert {(r.source, r.target, r.copies) for r in plan if r.source != "big"} == {
        ("small", 200.0, 2),
        ("none", 0.0, 0),
    }
    big_rows = [row for row in plan if row.source == "big"]
    source_size = sum(row.size for row in big_rows)
    assert big_rows[0].target == pytest.approx(1.3 * (source_size + 200) - 200)
    big_rows.sort(
        key=lambda r: r.draw / (1 - r.draw) / (r.inclusion / (1 - r.inclusion))
    )
    target_errors = [
        abs(total - big_rows[0].target)
        for total in accumulate([source_size, *(r.size for r in big_rows)])
    ]
    sample_count = target_errors.index(min(target_errors))
    assert [row.copies for row in big_rows] == [2] * sample_count + [1] * (
        len(big_rows) - sample_count
    )
    for remainder in range(3):
        importance_group = [row for row in big_rows if row.doc_id % 3 == remainder]
        assert importance_group[0].inclusion == pytest.approx(
            0.1 * (2 * remainder + 1), rel=0.1
        )
        sampled_fraction = sum(row.copies - 1 for row in importance_group) / len(
            importance_group
        )
        assert sampled_fraction == pytest.approx(
            importance_group[0].inclusion, abs=0.06
        )


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = make_edge_case_documents() + [
        make_document(n, "a b c", source="other") for n in range(20)
    ]
    docs = add_conflicting_columns(
        create_df(spark, rows), "rank", "draw", "whole", "size", "Copies"
    )
    weights_df = spark.createDataFrame(
        [(None, 1.0), ("web", 900.0), ("other", 1.0)], ["source", "weight"]
    )
    plan = mixing.plan_mix(docs, weights_df, budget=1.2).collect()

    assert_rows(
        [(*r[:5], r.size) for r in plan], [(*r, len(split_words(r[1]))) for r in rows]
    )
    assert len({row.copies for row in plan if row.doc_id == -5}) == 1
    for source in (None, "web", "other"):
        source_rows = [row for row in plan if row.source == source]
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            source_rows[0].target > 0
            and abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
    assert {row.copies for row in plan} <= {0, 1, 2}

    mixed_df = mixing.mix(docs.repartition(5), weights_df, budget=1.2)
    assert mixed_df.columns == docs.columns
    assert_rows(
        mixed_df, [(*row[:5], *["mine"] * 6) for row in plan for _ in range(row.copies)]
    )


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "\uffff", "\U0001f681", None]
    docs = create_df(
        spark, [make_document(1, "", source=source) for source in reversed(sources * 2)]
    )
    assert_rows(
        mixing.cyclic_weights(docs, (3, 1, 2)), zip(sources, (3.0, 1.0, 2.0, 3.0, 1.0))
    )
