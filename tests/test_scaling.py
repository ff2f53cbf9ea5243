"""Skew-safe primitives match their naive equivalents and spread hot keys across partitions."""

import random
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyfurrow.scaling import ordered
from skyfurrow.scaling.components import with_component
from skyfurrow.scaling.expand import explode_range
from skyfurrow.scaling.hot_keys import (
    HotGroups,
    compute_bucket_sizes,
    has_oversized_group,
    find_skewed_buckets,
    detect_hot_groups,
)
from skyfurrow.scaling.joins import fits_broadcast, equi_join, join_lookup, match_many
from skyfurrow.scaling.ordered import OrderedGroups
from skyfurrow.settings import get_broadcast_threshold
from skyfurrow.sources import folders
from skyfurrow.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tests.support import assert_rows, session_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which key 0 and the null key each hold a third of the rows."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 END")
    return spark.range(3000, numPartitions=6).select(key.alias("key"), "id")


def get_largest_partition_share(df) -> float:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_join_lookup_matches_equi_join(spark, skewed, at_any_scale, how, null_safe):
    lookup_df = spark.range(100).selectExpr("nullif(id, 7) AS key", "id * 2 AS value")
    expected = equi_join(skewed, lookup_df, ["key"], how, null_safe).collect()
    assert_rows(
        join_lookup(skewed, lookup_df, ["key"], how, null_safe=null_safe), expected
    )


def test_join_lookup_splits_hot_keys(spark, skewed, as_if_huge):
    lookup_df = spark.range(200).selectExpr("id AS key", "id AS value")
    assert get_largest_partition_share(skewed.join(lookup_df, "key", "left")) > 0.33
    assert get_largest_partition_share(join_lookup(skewed, lookup_df, ["key"])) < 0.25


def test_precomputed_bucket_sizes_detect_skew_for_multiple_groupings(
    spark, skewed, as_if_huge
):
    groupings = [
        (["key"], F.lit(True)),
        (["key"], F.col("key") < 9),
        (["id"], F.col("id") < 0),
    ]
    bucket_sizes = compute_bucket_sizes(skewed, *groupings)
    for (keys, condition), sizes in zip(groupings, bucket_sizes):
        expected = find_skewed_buckets(skewed.filter(condition), keys, 4)
        assert find_skewed_buckets(skewed.limit(0), keys, 4, sizes) == expected
    lookup_df = spark.range(200).selectExpr("id AS key", "id AS value")
    assert (
        get_largest_partition_share(
            join_lookup(skewed, lookup_df, ["key"], sizes=bucket_sizes[0])
        )
        < 0.25
    )


def test_join_lookup_partitioning_is_deterministic_on_task_retry(
    spark, skewed, as_if_huge
):
    lookup_df = spark.range(200).selectExpr("id AS key", "id AS value")

    def get_partition_assignments(seed: int):
        # A retried task sees rows in a different order, as shuffle blocks arrive in any order.
        reordered_df = skewed.sortWithinPartitions(F.rand(seed))
        return (
            join_lookup(reordered_df, lookup_df, ["key"])
            .select("id", F.spark_partition_id())
            .collect()
        )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_rows(get_partition_assignments(1), get_partition_assignments(2))


def test_match_many_emits_each_match_once(spark, skewed, at_any_scale):
    right_df = spark.range(60).selectExpr(
        "greatest(id - 40, 0) AS key", "id % 7 AS other"
    )
    assert_rows(
        match_many(skewed, right_df, ["key"]), skewed.join(right_df, "key").collect()
    )


def test_match_many_splits_hot_keys(skewed, as_if_huge):
    assert has_oversized_group(skewed, ["key"]) and not has_oversized_group(
        skewed, ["id"]
    )
    assert (
        get_largest_partition_share(
            match_many(skewed, skewed.toDF("key", "other"), ["key"])
        )
        < 0.25
    )


def test_match_many_splits_every_hot_key_at_high_cardinality(spark, as_if_huge):
    df = spark.range(12_000).selectExpr("id % 1200 AS key", "id")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = match_many(df, df.toDF("key", "other"), ["key"])
        partition_counts_df = (
            joined_df.select("key", F.spark_partition_id())
            .distinct()
            .groupBy("key")
            .count()
        )
        assert partition_counts_df.filter("count > 1").count() == 1200


@pytest.mark.parametrize(
    ("setting", "size"), [("10m", 10 << 20), ("2KB", 2048), ("-1", -1)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, size):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == size


def test_fits_broadcast_accounts_for_string_and_array_sizes(spark):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "10k"}):
        assert fits_broadcast(
            spark.range(10).selectExpr("id", "repeat('a', 10) AS text")
        )
        assert not fits_broadcast(spark.range(10_000))
        assert not fits_broadcast(
            spark.range(10).selectExpr("repeat('a', 3000) AS text")
        )
        assert not fits_broadcast(
            spark.range(10).selectExpr("array_repeat(struct(id), 500) AS a")
        )


@pytest.mark.parametrize("in_blocks", ["false", "key <=> 0", "true"])
def test_ordered_scans_match_window_functions(skewed, in_blocks):
    hot_groups = HotGroups(in_blocks != "false", F.expr(in_blocks))
    df = skewed.withColumn("value", F.nullif(F.hash("id") % 50, F.lit(3)))
    scanned = OrderedGroups.of(df, ["key"], ["id"], hot_groups).scan(
        total=ordered.group_total("value"),
        running=ordered.sum_preceding("value"),
        least=ordered.min_preceding("value"),
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.sum("value").over(Window.partitionBy("key")),
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.min("value").over(preceding_window),
        F.lag(F.struct("id", "value")).over(window),
        F.lead(F.struct("id")).over(window),
    )
    assert_rows(scanned.with_previous("value").with_next().rows, expected_df.collect())


def test_hot_groups_must_be_both_large_and_dominant(spark, skewed, request):
    assert not detect_hot_groups(skewed, ["key"]).exist
    request.getfixturevalue("as_if_huge")
    assert detect_hot_groups(skewed, ["key"]).exist
    assert not detect_hot_groups(
        spark.range(3000).selectExpr("id % 30 AS key"), ["key"]
    ).exist


def test_ordered_scans_split_hot_group(spark, as_if_huge):
    df = spark.range(3000).selectExpr("0 AS key", "id")
    scanned_df = (
        OrderedGroups.of(df, ["key"], ["id"])
        .scan(position=ordered.sum_preceding(1))
        .rows
    )
    assert get_largest_partition_share(scanned_df.filter("position = id")) < 0.25


def test_explode_range_covers_short_and_long_ranges(spark, at_any_scale):
    ranges = [(5, 5), (-2, 37), (0, 40), (1, 1000)]
    df = spark.createDataFrame(ranges, "low bigint, high bigint")
    expected = [(low, high, n) for low, high in ranges for n in range(low, high + 1)]
    assert_rows(explode_range(df, F.col("low"), F.col("high"), "n"), expected)


def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, at_any_scale
):
    ids = random.Random(3).sample(range(-(2**61), 2**61), 700)
    chain = ids[:500]
    star = ids[500:690]
    isolated = ids[690:]
    edges = [(1, a, b) for a, b in pairwise(chain)] + [
        (1, star[0], leaf) for leaf in star
    ]
    edges.append((2, chain[0], star[0]))
    nodes_df = spark.createDataFrame(
        [(g, n) for g in (1, 2) for n in ids], "g bigint, n bigint"
    )
    edges_df = spark.createDataFrame(edges, "g bigint, a bigint, b bigint")

    labelled_df = with_component(nodes_df, "n", edges_df, "g")
    components_df = labelled_df.groupBy("g", "component").agg(
        F.sort_array(F.collect_list("n"))
    )
    pair = {chain[0], star[0]}
    expected = [(1, sorted(chain)), (1, sorted(star)), (2, sorted(pair))]
    expected += [(1, [n]) for n in isolated] + [(2, [n]) for n in ids if n not in pair]
    assert_rows(components_df.drop("component"), expected)


def test_single_graph_is_contracted_without_python_solver(spark, monkeypatch):
    monkeypatch.delattr("skyfurrow.scaling.components._solve_small_graphs")
    edges_df = spark.range(300).selectExpr("id AS a", "id + 3 AS b")
    by_component = with_component(spark.range(305), "id", edges_df).groupBy("component")
    components_df = by_component.agg(F.min("id"), F.count("*")).drop("component")
    assert_rows(components_df, [(0, 101), (1, 101), (2, 101), (303, 1), (304, 1)])


def test_scratch_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope() as keep:
        result = keep(outer_df)
        (temp_file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in temp_file
    assert not folders.exists(spark, temp_file)
    assert outer_df.count() == result.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        folders.OwnedFolder(spark, str(tmp_path))
