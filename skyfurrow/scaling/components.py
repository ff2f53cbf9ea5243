"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.values import null_to_zero
from skyfurrow.scaling.joins import join_lookup, row_count_fits_broadcast
from skyfurrow.settings import get_hot_group_threshold
from skyfurrow.sources.scratch import materialize

_GRAPH_COLUMN = "_graph"

# Graphs larger than this multiple of the average batch size must be contracted first.
_LARGEST_GRAPH_BATCHES = 4


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, graph_col: str | None = None
) -> DataFrame:
    """Add ``component``, the id of a representative node in each row's connected component.

    ``edges`` has the integer columns ``a`` and ``b``. ``graph_col`` names a column in both inputs
    that identifies independent graphs, such as the mission id; component ids are scoped to it.

    Each iteration merges every node into the neighbour with the lowest hash, removing a constant
    fraction of the nodes regardless of diameter. A single graph is contracted until no edges remain.
    Independent graphs are contracted until all are small, then solved in parallel in bounded batches.
    """
    graph_id = (F.col(graph_col) if graph_col else F.lit(0)).cast("bigint")
    edges = _deduplicate_edges(edges.select(graph_id.alias(_GRAPH_COLUMN), "a", "b"))
    edges_per_batch = get_hot_group_threshold(df.sparkSession)
    contraction_threshold = _LARGEST_GRAPH_BATCHES * edges_per_batch if graph_col else 0
    mappings = []
    for iteration in itertools.count():
        edge_counts = edges.groupBy([_GRAPH_COLUMN] if graph_col else []).count()
        max_edges, total_edges = edge_counts.agg(
            null_to_zero(F.max("count")), null_to_zero(F.sum("count"))
        ).first()
        if max_edges <= contraction_threshold:
            break
        # Use each seed twice: two passes with the same hashes contract any star graph to one node.
        mapping = materialize(_label_by_min_hash_neighbour(edges, seed=iteration // 2))
        can_broadcast = row_count_fits_broadcast(mapping, 2 * total_edges)
        edges = _deduplicate_edges(
            _relabel(
                _relabel(edges, "a", mapping, can_broadcast),
                "b",
                mapping,
                can_broadcast,
            )
        )
        mappings.append((mapping, can_broadcast))
    if total_edges:
        final_mapping = materialize(
            _solve_small_graphs(edges, math.ceil(total_edges / edges_per_batch))
        )
        mappings.append(
            (final_mapping, row_count_fits_broadcast(final_mapping, 2 * total_edges))
        )

    initial_components = df.withColumns(
        {_GRAPH_COLUMN: graph_id, "component": F.col(node_col)}
    )
    if not mappings:
        return initial_components.drop(_GRAPH_COLUMN)
    labels, can_broadcast = mappings.pop()
    for mapping, can_broadcast_mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "label", labels, can_broadcast))
        can_broadcast = can_broadcast_mapping
    return _relabel(initial_components, "component", labels, can_broadcast).drop(
        _GRAPH_COLUMN
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and materialize the result."""
    canonical_edges = edges.select(
        _GRAPH_COLUMN, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.where(F.col("a") != F.col("b")).distinct())


def _label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""

    def hash_node(node_col: str):
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        _GRAPH_COLUMN,
        F.explode(F.array("a", "b")).alias("node"),
        min_hash_endpoint.alias("label"),
    )
    return candidates.groupBy(_GRAPH_COLUMN, "node").agg(
        F.min_by("label", hash_node("label")).alias("label")
    )


def _relabel(
    df: DataFrame, node_col: str, labels: DataFrame, can_broadcast: bool | None = None
) -> DataFrame:
    """Replace the ids in ``node_col`` with their labels, leaving unmatched ids unchanged."""
    lookup = labels.select(
        _GRAPH_COLUMN, F.col("node").alias(node_col), F.col("label").alias("_label")
    )
    labelled = join_lookup(df, lookup, [_GRAPH_COLUMN, node_col], small=can_broadcast)
    return labelled.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def _solve_small_graphs(edges: DataFrame, num_batches: int) -> DataFrame:
    """Label the components of many small graphs, running one vectorised union-find per batch."""

    def run_union_find(batch: pd.DataFrame) -> pd.DataFrame:
        graph_ids = np.tile(batch[_GRAPH_COLUMN], 2)
        endpoints, nodes = pd.MultiIndex.from_arrays(
            [graph_ids, np.r_[batch["a"], batch["b"]]]
        ).factorize()
        root = np.arange(len(nodes))
        a, b = np.split(endpoints, 2)
        while (a != b).any():
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
            a, b = root[a], root[b]
        node_ids = nodes.get_level_values(1)
        return pd.DataFrame(
            {
                _GRAPH_COLUMN: nodes.get_level_values(0),
                "node": node_ids,
                "label": node_ids[root],
            }
        )

    batched = edges.withColumn(
        "_batch", F.pmod(F.xxhash64(_GRAPH_COLUMN), F.lit(num_batches))
    )
    schema = f"{_GRAPH_COLUMN} bigint, node bigint, label bigint"
    return batched.groupBy("_batch").applyInPandas(run_union_find, schema)
