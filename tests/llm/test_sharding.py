"""Test Hilbert sharding: curve correctness, balanced shard sizes and data skipping."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest

from skyfurrow.llm import sharding
from skyfurrow.llm.ordering import with_global_position
from tests.llm.corpus import (
    make_document,
    create_df,
    make_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import assert_rows, session_settings


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [f"axis_{n}" for n in range(dimensions)]
    coordinates = [
        f"(id >> {bits * n}) % {2**bits} AS {axis}" for n, axis in enumerate(axes)
    ]
    cells_df = spark.range(2 ** (bits * dimensions)).selectExpr(*coordinates)
    cells_df = cells_df.selectExpr("*", "array(*) AS cell")
    path = sorted(
        sharding.with_hilbert_index(cells_df, axes, bits).collect(),
        key=lambda r: r.curve_index,
    )
    assert [step.curve_index for step in path] == list(range(len(path)))
    assert {tuple(step.cell) for step in path} == set(
        product(range(2**bits), repeat=dimensions)
    )
    assert all(
        sum(abs(p - q) for p, q in zip(a.cell, b.cell)) == 1 for a, b in pairwise(path)
    )


def test_shards_are_balanced_with_edge_cases_and_skew(spark):
    rows = make_edge_case_documents() + [
        make_document(n % 50, "same") for n in range(100)
    ]
    docs = add_conflicting_columns(
        create_df(spark, rows), "position", "tie", "id", "axis_0", "Shard", "slot"
    )
    sharded_rows = sharding.assign_shards(
        docs, ["lang", "source", "n_chars"], 7
    ).collect()

    assert_rows([row[:6] for row in sharded_rows], [(*row, "mine") for row in rows])
    assert {(row.position, row.tie, row.id, row.axis_0) for row in sharded_rows} == {
        ("mine",) * 4
    }
    sizes = Counter(row.shard for row in sharded_rows)
    assert (
        sorted(sizes) == list(range(7))
        and max(sizes.values()) - min(sizes.values()) == 1
    )
    sorted_rows = sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in sorted_rows] == [
        n for shard in range(7) for n in range(sizes[shard])
    ]
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(sorted_rows))
    assert sorted_rows[0][:5] == (None,) * 5


def test_filter_on_either_dimension_skips_most_written_shards(spark, tmp_path):
    rng = random.Random(1)
    points = [
        (n, rng.lognormvariate(0, 3), f"site{rng.randrange(900):03}")
        for n in range(3200)
    ]
    df = spark.createDataFrame(points, "doc_id bigint, score double, site string")
    sharding.write_shards(
        sharding.assign_shards(df, ["score", "site"], 32), str(tmp_path / "out")
    )

    written_df = spark.read.parquet(str(tmp_path / "out"))
    bounds = sharding.shard_bounds(written_df, ["score", "site"]).collect()
    assert [shard.n_rows for shard in bounds] == [100] * 32
    assert sum(shard.min_score <= 2.0 <= shard.max_score for shard in bounds) <= 10
    assert sum(shard.min_site <= "site300" <= shard.max_site for shard in bounds) <= 10


def test_identical_rows_are_numbered_across_multiple_tasks(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_global_position(
            spark.range(600, numPartitions=6).selectExpr("0 AS key"), ["key"]
        )
        assert sorted(row.position for row in numbered_df.collect()) == list(range(600))
    assert len(numbered_df.inputFiles()) >= 5


def test_rejects_hilbert_index_overflow(spark):
    with pytest.raises(ValueError, match="bits"):
        sharding.assign_shards(create_df(spark, []), ["lang"] * 6, 4, bits=12)
