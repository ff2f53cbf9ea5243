"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

import itertools
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.values import hash_uniform
from skyfurrow.llm.columns import pack_columns, to_valid_utf8, unpack_columns
from skyfurrow.llm.prefixes import (
    PrefixFilter,
    find_leader_candidates,
    count_posting_pairs,
)
from skyfurrow.llm.shingles import find_overlapping_texts, with_shingles
from skyfurrow.scaling.components import with_component
from skyfurrow.scaling.joins import join_lookup
from skyfurrow.settings import get_broadcast_threshold, shuffles_released
from skyfurrow.sources.scratch import materialize, scratch_scope

_DOCUMENT = ["doc_id", "text_key"]

# Broadcast up to this many keys to avoid shuffling all the texts.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """Clusters of similar documents and the edges that connect them.

    ``members`` has one row per input row: ``doc_id``, ``text_key`` (text hash), ``n_shingles``,
    ``representative_id`` (smallest id with the same shingle set), ``component_id`` (smallest id in
    the connected component) and ``leads`` (whether this row is the ``component_id`` document).

    ``links`` has pairs of representatives: ``left_id``, ``right_id`` and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 75,
    max_matches: int = 4,
    every_link: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> JaccardJoin:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``percent``%.

    Identical sets are deduplicated before the join. `PrefixFilter` generates candidate pairs, which
    are verified on their full sets of 64-bit shingle hashes. The clusters match those of the full
    join. Pairs already known to share a cluster are skipped unless ``every_link`` is set, which
    makes the cost quadratic in the size of a near-duplicate group.

    A text with fewer than ``width`` words forms one shingle. Texts that are null or have no words
    never match. Each row is a separate document even if ids repeat, and null ids sort last. Input
    columns other than ``id_col`` and ``text_col`` are dropped, and empty input gives empty results.
    """
    if width < 1 or max_matches < 1 or not 0 < percent <= 100:
        raise ValueError(
            "width and max_matches must be positive, and percent from 1 to 100"
        )
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        _text_key(text_col).alias("text_key"),
        to_valid_utf8(text_col).alias("text"),
    )
    with scratch_scope() as persist, shuffles_released(docs.sparkSession):
        overlap_keys = materialize(find_overlapping_texts(texts, width, percent))
        flags = overlap_keys.withColumn("wanted", F.lit(True))
        flagged = join_lookup(
            texts, flags, ["text_key"], small=_can_broadcast(overlap_keys)
        )
        shingled = materialize(with_shingles(flagged, width))
        shingled = shingled.withColumn(
            "rank", F.struct(F.isnull("doc_id").alias("unnamed"), *_DOCUMENT)
        )
        sets = shingled.filter("size > 0").groupBy("set_key", "size")
        sets = sets.agg(
            F.min("rank").alias("first"), F.any_value("shingles").alias("shingles")
        )
        sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()))

        overlapping = sets.filter(F.size("shingles") > 0)
        edges = _find_verified_edges(
            overlapping, PrefixFilter(percent, max_matches), every_link
        )
        return JaccardJoin(
            persist(_assign_clusters(shingled, sets, edges)),
            persist(edges.drop("a", "b")),
        )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` cluster, unchanged.

    Documents with no words are retained, but rows with the same id and text are deduplicated.
    """
    members = jaccard_join(docs, id_col=id_col, text_col=text_col, **options).members
    key_counts = members.groupBy(*_DOCUMENT, "leads").count()
    dup_keys = materialize(key_counts.filter("NOT leads OR count > 1").drop("count"))
    packed = pack_columns(docs, doc_id=F.col(id_col), text_key=_text_key(text_col))
    deduped = join_lookup(
        packed,
        dup_keys,
        _DOCUMENT,
        "left_anti",
        null_safe=True,
        small=_can_broadcast(dup_keys),
    )
    dup_leader_keys = dup_keys.filter("leads")
    if not dup_leader_keys.isEmpty():
        leader_rows = join_lookup(
            packed, dup_leader_keys, _DOCUMENT, "left_semi", null_safe=True
        )
        deduped = deduped.unionByName(leader_rows.dropDuplicates(_DOCUMENT))
    return unpack_columns(deduped)


def _text_key(text_col: str) -> Column:
    return F.xxhash64(text_col)


def _can_broadcast(keys: DataFrame) -> bool:
    return (
        get_broadcast_threshold(keys.sparkSession) >= 0
        and keys.count() <= MAX_BROADCAST_KEYS
    )


def _find_verified_edges(
    sets: DataFrame, prefix_filter: PrefixFilter, every_link: bool
) -> DataFrame:
    """Find enough verified edges to produce the same connected components as the full join.

    While the posting lists would yield more pairs than they have entries, each set is first
    compared with a single leader. This clusters a near-duplicate group in linear time. All
    remaining cross-group pairs are then searched, so the optimization loses no recall.
    """
    postings = materialize(prefix_filter.postings(sets))
    columns = postings.columns
    n_postings = postings.count()
    edge_dfs, prev_n_pairs = [], math.inf
    for iteration in itertools.count():
        # Start with each list's most typical set as leader, then choose leaders pseudo-randomly.
        priority = (
            hash_uniform("node", seed=iteration) if iteration else F.col("typical")
        )
        cross_group = materialize(prefix_filter.contested(postings, priority))
        if (
            every_link
            or not n_postings
            < (n_pairs := count_posting_pairs(cross_group))
            < prev_n_pairs / 2
        ):
            break
        prev_n_pairs = n_pairs
        leader_edges = _verified(
            find_leader_candidates(cross_group), sets, prefix_filter.percent
        )
        edge_dfs.append(leader_edges.drop("home"))
        group_updates = leader_edges.selectExpr("a AS node", "home")
        joined = cross_group.select(*columns).join(group_updates, "node", "left")
        postings = materialize(
            joined.withColumn("group", F.coalesce("home", "group")).drop("home")
        )
    edge_dfs.append(
        _verified(prefix_filter.candidates(cross_group), sets, prefix_filter.percent)
    )
    return reduce(DataFrame.union, edge_dfs)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Materialize the node pairs (``a``, ``b``) whose full sets meet the similarity threshold."""

    def select_join_side(side: str) -> DataFrame:
        set_struct = F.struct("first", "size", "shingles").alias(f"set_{side}")
        return sets.select(F.col("node").alias(side), set_struct)

    joined = (
        materialize(pairs)
        .join(select_join_side("a"), "a")
        .join(select_join_side("b"), "b")
    )
    intersection_size = F.size(
        F.array_intersect("set_a.shingles", "set_b.shingles")
    ).cast("bigint")
    # Use a generator so that the intersection is not recomputed inside the filter.
    with_overlap = joined.withColumn("shared", F.explode(F.array(intersection_size)))
    union_size = F.col("set_a.size") + F.col("set_b.size") - F.col("shared")
    return materialize(
        with_overlap.filter(F.col("shared") * 100 >= union_size * percent).select(
            *pairs.columns,
            F.least("set_a.first", "set_b.first")["doc_id"].alias("left_id"),
            F.greatest("set_a.first", "set_b.first")["doc_id"].alias("right_id"),
            (F.col("shared") / union_size).alias("similarity"),
        )
    )


def _assign_clusters(docs: DataFrame, sets: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = materialize(
        with_component(sets.select("set_key", "first", "node"), "node", edges)
    )
    leaders = materialize(
        labelled.groupBy("component").agg(F.min("first").alias("leader"))
    )
    clusters = labelled.join(leaders, "component").select("set_key", "first", "leader")
    leader = F.coalesce("leader", "rank")
    return join_lookup(
        docs.drop("shingles"), materialize(clusters), ["set_key"]
    ).select(
        *_DOCUMENT,
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "rank")["doc_id"].alias("representative_id"),
        leader["doc_id"].alias("component_id"),
        (leader == F.col("rank")).alias("leads"),
    )
