"""Graph analyses of drones connected by shared zones.

A zone visited by k drones implies O(k^2) edges. Both analyses represent large zones as hub nodes
to avoid materializing every pairwise edge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.telemetry import has_zone, is_event_type, is_worker
from skyfurrow.functions.values import column, null_to_zero
from skyfurrow.operators.cleaning import filter_by_event_type
from skyfurrow.scaling.components import with_component
from skyfurrow.scaling.hot_keys import detect_hot_groups
from skyfurrow.scaling.joins import (
    join_lookup,
    match_many,
    row_count_fits_broadcast,
    with_group_aggregates,
)
from skyfurrow.schema import ZONE_CLAIMED, ZONE_PROCESSED
from skyfurrow.sources.scratch import checkpoint, materialize

# Zones with more drones than this are treated as hubs.
_SMALL_ZONE = 16

# Node types in the handover graph.
_DRONE, _HUB, _POOL = range(3)
_HOPS_PER_PLAN = 4


def find_cooperation_groups(events: DataFrame) -> DataFrame:
    """Return each worker drone's partner count and connected component in the shared-zone graph."""
    roles = _get_zone_roles(events, leader=F.min("drone_id"), crew=F.count("*"))
    shared_visits = roles.filter(F.col("crew") > 1)
    drones = materialize(roles.select("drone_id").distinct())
    # Linking a zone's drones to one leader yields the same components as linking every pair.
    star_edges = shared_visits.select(
        F.col("leader").alias("a"), F.col("drone_id").alias("b")
    )
    groups = with_group_aggregates(
        with_component(drones, "drone_id", star_edges),
        ["component"],
        group_id=F.min("drone_id"),
        group_size=F.count("*"),
    )
    partner_counts = _count_partners(shared_visits)
    return groups.join(partner_counts, "drone_id", "left").select(
        "drone_id", null_to_zero("partners").alias("partners"), "group_id", "group_size"
    )


def handover_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over handovers: edges from drones that abandoned a zone to its finishers.

    Uniformly distributed score is held in one extra node, the pool, whose outgoing edges are the
    average of all drones' edges. Each iteration is then a join and sum with no global aggregate.
    """
    finished = F.col("finished")
    roles = _get_zone_roles(
        events, leavers=F.count_if(~finished), finishers=F.count_if(finished)
    )
    drones = materialize(
        roles.groupBy("drone_id").agg(
            null_to_zero(F.sum(F.when(~finished, F.col("finishers")))).alias(
                "handed_over"
            ),
            null_to_zero(F.sum(F.when(finished, F.col("leavers")))).alias("taken_over"),
        )
    )
    handover_roles = roles.filter("leavers > 0 AND finishers > 0")
    handover_roles = handover_roles.withColumn(
        "is_hub", F.col("finishers") > _SMALL_ZONE
    )
    fleet_size = max(drones.count(), 1)
    hub_count = handover_roles.filter("is_hub").select("zone_id").distinct().count()
    edges_by_hop = [
        materialize(
            _add_pool_edges(
                _build_handover_edges(handover_roles, drones, damping), fleet_size
            )
        )
    ]
    if hub_count:
        edges_by_hop.append(
            materialize(_build_hub_outgoing_edges(handover_roles, drones))
        )

    initial_scores = events.sparkSession.range(1).select(
        _node_struct(_POOL), F.lit(1.0)
    )
    scores = checkpoint(initial_scores.toDF("source", "held"))
    can_broadcast = row_count_fits_broadcast(scores, fleet_size + hub_count + 1)
    incoming_score = F.sum(F.col("held") * F.col("share")).alias("held")
    for hop, edges in enumerate(edges_by_hop * iterations, start=1):
        contributions = join_lookup(
            edges, scores, ["source"], "inner", small=can_broadcast
        )
        scores = (
            contributions.groupBy("target").agg(incoming_score).toDF(*scores.columns)
        )
        if hop % _HOPS_PER_PLAN == 0:
            scores = checkpoint(scores)

    base_score = (
        scores.filter(F.col("source.kind") == _POOL)
        .agg(F.sum("held") / fleet_size)
        .scalar()
    )
    scored = drones.withColumn("source", _node_struct(_DRONE, "drone_id")).join(
        scores, "source", "left"
    )
    return scored.select(
        *drones.columns, (base_score + null_to_zero("held")).alias("score")
    )


def _get_zone_roles(events: DataFrame, **zone_aggregates: Column) -> DataFrame:
    """Return one row per zone and worker drone, with a ``finished`` flag and zone aggregates."""
    work = filter_by_event_type(events, ZONE_CLAIMED, ZONE_PROCESSED).filter(
        is_worker() & has_zone()
    )
    roles = work.groupBy("zone_id", "drone_id").agg(
        F.bool_or(is_event_type(ZONE_PROCESSED)).alias("finished")
    )
    hot_zones = detect_hot_groups(work, ["zone_id"])
    return materialize(
        with_group_aggregates(roles, ["zone_id"], hot_zones, **zone_aggregates)
    )


def _count_partners(shared_visits: DataFrame) -> DataFrame:
    """Return the exact number of distinct drones that each drone shares a zone with.

    Drones that visited the same hubs form an equivalence class, keyed by a 128-bit hash of those
    hubs. Hub partners are counted by pairing classes rather than individual drones.
    """
    visit_keys = ["zone_id", "drone_id"]
    is_hub = F.col("crew") > _SMALL_ZONE
    hub_visits = shared_visits.filter(is_hub).select(*visit_keys)
    non_hub_visits = shared_visits.filter(~is_hub).select(*visit_keys)
    pairs = non_hub_visits.join(non_hub_visits.toDF("zone_id", "partner"), "zone_id")
    pairs = (
        pairs.filter(F.col("drone_id") != F.col("partner")).drop("zone_id").distinct()
    )
    if hub_visits.isEmpty():
        return pairs.groupBy("drone_id").agg(F.count("*").alias("partners"))

    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), "zone_id")).alias(half)
        for half in ("low", "high")
    )
    classes = materialize(
        hub_visits.groupBy("drone_id").agg(F.struct(*hash_halves).alias("class"))
    )
    class_pairs = materialize(
        _find_classes_sharing_hubs(join_lookup(hub_visits, classes, ["drone_id"]))
    )
    class_partner_counts = materialize(
        class_pairs.groupBy("class").agg((F.sum("members") - 1).alias("partners"))
    )
    hub_partner_counts = join_lookup(classes, class_partner_counts, ["class"]).drop(
        "class"
    )

    pairs = join_lookup(pairs, classes, ["drone_id"])
    pairs = join_lookup(pairs, classes.toDF("partner", "other"), ["partner"])
    non_hub_pairs = join_lookup(
        materialize(pairs), class_pairs, ["class", "other"], "left_anti"
    )
    partial_counts = hub_partner_counts.union(
        non_hub_pairs.select("drone_id", F.lit(1))
    )
    return partial_counts.groupBy("drone_id").agg(F.sum("partners").alias("partners"))


def _find_classes_sharing_hubs(visits: DataFrame) -> DataFrame:
    """Return (``class``, ``other``) pairs sharing a hub; ``members`` is the size of ``other``."""
    hub_classes = materialize(
        visits.groupBy("zone_id", "class").agg(F.count("*").alias("members"))
    )
    other_classes = hub_classes.withColumnRenamed("class", "other")
    return (
        match_many(hub_classes.drop("members"), other_classes, ["zone_id"])
        .drop("zone_id")
        .distinct()
    )


def _node_struct(kind: int, node_id: str | int = 0) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), column(node_id).cast("bigint").alias("id")
    )


def _select_edges(
    df: DataFrame, source: Column, target: Column, share: Column | float
) -> DataFrame:
    return df.select(
        source.alias("source"), target.alias("target"), F.lit(share).alias("share")
    )


def _build_handover_edges(
    handover_roles: DataFrame, drones: DataFrame, damping: float
) -> DataFrame:
    """Build weighted edges from each drone to finishers, hubs and the pool."""
    leavers = join_lookup(handover_roles.filter("NOT finished"), drones, ["drone_id"])
    finishers = handover_roles.filter("finished AND NOT is_hub").selectExpr(
        "zone_id", "drone_id AS heir"
    )
    target_node = F.when(F.col("is_hub"), _node_struct(_HUB, "zone_id")).otherwise(
        _node_struct(_DRONE, "heir")
    )
    drone_node = _node_struct(_DRONE, "drone_id")
    out_degree = F.col("handed_over")
    handover_edges = _select_edges(
        join_lookup(leavers, finishers, ["zone_id"]),
        drone_node,
        target_node,
        damping / out_degree,
    )
    teleport_share = F.when(out_degree > 0, 1 - damping).otherwise(1.0)
    return handover_edges.union(
        _select_edges(drones, drone_node, _node_struct(_POOL), teleport_share)
    )


def _add_pool_edges(edges: DataFrame, fleet_size: int) -> DataFrame:
    """Add the pool's outgoing edges as the average of all drones' edges and merge parallel edges."""
    drone_edge = F.struct("source", "share")
    pool_edge = F.struct(
        _node_struct(_POOL).alias("source"),
        (F.col("share") / fleet_size).alias("share"),
    )
    all_edges = edges.select("target", F.inline(F.array(drone_edge, pool_edge)))
    return all_edges.groupBy("source", "target").agg(F.sum("share").alias("share"))


def _build_hub_outgoing_edges(
    handover_roles: DataFrame, drones: DataFrame
) -> DataFrame:
    """Build second-hop edges from hubs to finishers, with self-loops to preserve other scores."""
    drone_node = _node_struct(_DRONE, "drone_id")
    return (
        _select_edges(
            handover_roles.filter("finished AND is_hub"),
            _node_struct(_HUB, "zone_id"),
            drone_node,
            1.0,
        )
        .union(_select_edges(drones, drone_node, drone_node, 1.0))
        .union(
            _select_edges(
                drones.limit(1), _node_struct(_POOL), _node_struct(_POOL), 1.0
            )
        )
    )
