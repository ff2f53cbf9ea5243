"""Adaptive prefix filtering for set-similarity joins (Wang, Li and Feng, 2012).

Shingles are ordered from rare to common. Two sets with a required overlap of ``a`` share a shingle
among the first ``size - a + 1`` of each, and ``m`` of them if those prefixes are ``m - 1`` longer.
``m`` is chosen per probing set, trading more posting list scans for fewer verifications.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.llm.batches import make_batch_udf, to_list_array, to_struct_array
from skyfurrow.llm.columns import with_struct_fields
from skyfurrow.scaling.joins import match_many
from skyfurrow.sources.scratch import materialize

# Per-shingle cost of verifying a candidate, relative to scanning one posting list entry.
_VERIFICATION_COST = 0.25

# All shingles of a common passage have long posting lists, so keep the tiles small.
_TILE_ROWS = 100

_POSTING_COLUMNS = ("node", "group", "size", "position", "matches")


@dataclass(frozen=True)
class PrefixFilter:
    """Prefix filter for a Jaccard threshold of ``percent``, using up to ``max_matches`` matches.

    Join inputs are materialized so that adaptive query execution can split skewed shingles.
    """

    percent: int
    max_matches: int

    def postings(self, sets: DataFrame) -> DataFrame:
        """Return one row per shared ``shingle`` in each set's prefix, with its ``position``.

        ``sets`` has ``node``, ``size`` and ``shingles``. Each output row also has its set's
        required ``matches``, its ``typical`` score, and a ``group`` initialized to the node itself.
        """
        exploded = sets.select("node", "size", F.explode("shingles").alias("shingle"))
        frequencies = materialize(
            exploded.groupBy("shingle").count().filter("count > 1")
        )
        shared = exploded.join(frequencies, "shingle").groupBy("node", "size")
        shared = shared.agg(
            F.collect_list(F.struct("count", "shingle")).alias("shared")
        )
        eligible = shared.filter(
            F.size("shared") * 100.0 >= F.col("size") * self.percent
        )
        result_type = "matches bigint, typical double, prefix array<bigint>"
        prefix_fn = partial(_compute_prefixes, self.percent, self.max_matches)
        prefix_udf = make_batch_udf(sets.sparkSession, prefix_fn, result_type)
        prefixes = with_struct_fields(eligible, prefix_udf(F.struct("shared", "size")))
        # Shingles unique to one set sort first and need no postings.
        prefixes = prefixes.withColumn("own", F.col("size") - F.size("shared")).drop(
            "shared"
        )
        prefix_rows = prefixes.select(
            "*", F.posexplode("prefix").alias("position", "shingle")
        )
        derived_cols = {
            "position": F.col("own") + F.col("position"),
            "group": F.col("node"),
        }
        return prefix_rows.withColumns(derived_cols).select(
            "shingle", "typical", *_POSTING_COLUMNS
        )

    def contested(self, postings: DataFrame, priority: Column) -> DataFrame:
        """Return postings that could still match across groups, with their posting list roles.

        A posting ``probes`` for smaller sets, is ``indexed`` for larger ones, or both. ``home`` is
        the list's largest group with an indexed posting, and ``stray`` flags all other groups.
        ``leader`` is the indexed posting in ``home`` with the highest ``priority`` (from 0 to 1).
        """
        size = F.col("size")
        is_indexable = self._within_prefix(
            F.struct(*_POSTING_COLUMNS), size, F.lit(self.max_matches)
        )
        group_stats = postings.groupBy("shingle", "group").agg(
            F.max("matches").alias("most_matches"),
            F.min(F.when(is_indexable, size)).alias("least_size"),
            F.max_by("node", F.when(is_indexable, priority)).alias("leader"),
            (F.count("*") + F.max(F.when(is_indexable, priority))).alias("standing"),
        )
        top_group = F.max(F.struct("standing", "group", "leader"))
        shingle_stats = group_stats.groupBy("shingle").agg(
            F.count("*").alias("groups"),
            F.max("most_matches").alias("most_matches"),
            F.min("least_size").alias("least_size"),
            top_group["group"].alias("home"),
            top_group["leader"].alias("leader"),
        )
        shingle_stats = materialize(
            shingle_stats.filter("groups > 1 AND least_size IS NOT NULL")
        )

        posting = F.struct(*_POSTING_COLUMNS)
        min_size = F.col("least_size")
        min_candidate_size = F.greatest(min_size, F.ceil(size * self.percent / 100))
        can_match = self._within_prefix(posting, min_candidate_size, F.col("matches"))
        is_probe = (min_size <= size) & can_match
        with_roles = postings.join(shingle_stats, "shingle").select(
            *postings.columns,
            "home",
            "leader",
            is_probe.alias("probes"),
            self._within_prefix(posting, size, F.col("most_matches")).alias("indexed"),
            (F.col("group") != F.col("home")).alias("stray"),
        )
        return with_roles.filter("probes OR indexed")

    def candidates(self, active_postings: DataFrame) -> DataFrame:
        """Return all cross-group pairs (``a``, ``b``) whose prefixes share enough shingles.

        Postings in the ``home`` group are joined only to their list's ``stray`` postings, never to
        each other. Long posting lists are split into tiles that are joined by separate tasks.
        """
        stray_keys = F.when(F.col("stray"), F.lit([True, False])).otherwise(
            F.lit([True])
        )
        probes = active_postings.filter("probes").select(
            "shingle",
            F.explode(stray_keys).alias("stray"),
            F.struct(*_POSTING_COLUMNS).alias("probe"),
        )
        index = active_postings.filter("indexed").select(
            "shingle", "stray", F.struct(*_POSTING_COLUMNS).alias("entry")
        )
        probe, entry = F.col("probe"), F.col("entry")
        tie_break = (entry["size"] == probe["size"]) & (entry["node"] < probe["node"])
        matched = match_many(
            probes, index, ["shingle", "stray"], tile_rows=_TILE_ROWS
        ).filter(
            (probe["group"] != entry["group"])
            & ((entry["size"] < probe["size"]) | tie_break)
            & (entry["size"] * 100 >= probe["size"] * self.percent)
            & self._within_prefix(probe, entry["size"], probe["matches"])
            & self._within_prefix(entry, probe["size"], probe["matches"])
        )
        pairs = matched.groupBy(
            probe["node"].alias("a"), entry["node"].alias("b"), "probe.matches"
        )
        return pairs.count().filter("count >= matches").select("a", "b")

    def _within_prefix(
        self, posting: Column, other_size: Column, matches: Column
    ) -> Column:
        """Check whether a posting is in the prefix needed to match a set of ``other_size``."""
        min_overlap = F.ceil(
            (posting["size"] + other_size) * self.percent / (100 + self.percent)
        )
        return posting["position"] < posting["size"] - min_overlap + matches


def _compute_prefixes(percent: int, max_matches: int, sets: pa.StructArray) -> pa.Array:
    matches, typicality, prefixes = [], [], []
    for shared, size in zip(sets.field("shared"), sets.field("size").to_pylist()):
        counts, shingles = (values.to_numpy() for values in shared.values.flatten())
        order = np.lexsort((shingles, counts))
        min_overlap = -(-size * percent // 100)
        base_length = len(counts) - min_overlap + 1
        match_limit = min(max_matches, min_overlap)
        matches.append(
            choose_match_count(counts[order], base_length, match_limit, size)
        )
        typicality.append(1 - size / (size + np.log(counts[order]).sum()))
        prefixes.append(shingles[order[: base_length + max_matches - 1]])
    lengths = np.fromiter(map(len, prefixes), np.int64)
    prefix = to_list_array(np.concatenate(prefixes), lengths)
    return to_struct_array(matches=matches, typical=typicality, prefix=prefix)


def choose_match_count(
    frequencies: np.ndarray, base_length: int, most: int, size: int
) -> int:
    """Return the match count, up to ``most``, that minimizes a set's estimated cost.

    ``frequencies`` is sorted ascending, and its first ``base_length`` entries form the one-match
    prefix. The cost covers postings scanned and candidates verified. Shingles of similar frequency
    are assumed to come from one passage and yield the same candidates, or none if the prefix
    contains too few of them.
    """
    other_counts = frequencies[: base_length + most - 1] - 1
    frequency_buckets = np.frexp(other_counts)[1]

    def estimate_cost(matches: int) -> float:
        length = base_length + matches - 1
        shingle_counts = np.bincount(frequency_buckets[:length])
        posting_counts = np.bincount(frequency_buckets[:length], other_counts[:length])
        can_match = shingle_counts >= matches
        n_candidates = (posting_counts[can_match] / shingle_counts[can_match]).sum()
        return posting_counts.sum() + n_candidates * size * _VERIFICATION_COST

    return min(range(1, most + 1), key=estimate_cost)


def count_posting_pairs(active_postings: DataFrame) -> int:
    """Count the posting pairs that `PrefixFilter.candidates` would compare."""
    probes = F.col("probes")
    indexed = F.col("indexed")
    stray = F.col("stray")
    n_pairs = F.count_if(probes & stray) * 1.0 * F.count_if(indexed)
    n_pairs += F.count_if(probes & ~stray) * 1.0 * F.count_if(indexed & stray)
    return int(
        active_postings.groupBy("shingle")
        .agg(n_pairs.alias("n"))
        .agg(F.sum("n"))
        .first()[0]
        or 0
    )


def find_leader_candidates(active_postings: DataFrame) -> DataFrame:
    """Pair each ``stray`` node ``a`` with the most frequent leader ``b`` of its prefix shingles.

    A leader qualifies only if it occurs at least ``matches`` times.
    """
    overlaps = (
        active_postings.filter("stray")
        .groupBy("node", "matches", "leader", "home")
        .count()
    )
    best = F.max(F.struct("count", "leader", "home"))
    by_node = overlaps.filter("count >= matches").groupBy(F.col("node").alias("a"))
    return by_node.agg(best["leader"].alias("b"), best["home"].alias("home"))
