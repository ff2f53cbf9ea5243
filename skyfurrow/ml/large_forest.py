"""Random forest training for very large datasets, using one aggregation per tree level.

MLlib stores a weight and a node id per row and tree, which costs hundreds of bytes per row. Here a
row takes one byte per feature, and weights and node ids are recomputed on each pass. Tasks build
histograms by node, class and bin, a shuffle sums them per tree, and only the best splits are
collected to the driver.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.ml.trees import Node, to_mllib_model, prune_tree, read_trees

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Binned rows with the label in the last column, keyed by (source partition id, block index).
Block = tuple[tuple[int, int], np.ndarray]

# Sized so that a block's working arrays fit in CPU cache and a task's blocks take a few dozen MB.
_BLOCK_ROWS = 32_768
_TASK_ROWS = 4_000_000

# If a tree's open nodes need more histogram counters than this, the level takes multiple passes.
_MOST_COUNTERS = 1_000_000

# As in MLlib, bin edges are quantiles of a sample. The trees are still trained on all rows.
_QUANTILE_ROWS = 100_000

# Lookup table from 16 random bits to a Poisson(1) bootstrap weight.
_TIMES_DRAWN = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_LEAST_DRAWN_BITS = int(_TIMES_DRAWN.searchsorted(1))


class GrownForest(Transformer):
    """A fitted forest that scores rows in batches and matches its MLlib model's predictions."""

    def __init__(
        self,
        estimator: RandomForestClassifier,
        trees: list[list[Node]],
        arities: list[int],
        bin_edges: dict[int, np.ndarray],
    ) -> None:
        super().__init__()
        self._estimator = estimator
        self._trees = trees
        self._arities = arities
        self._edges = bin_edges

    def cut(self, depth: int) -> "GrownForest":
        """Return the forest truncated to ``depth``, as if training had stopped there."""
        estimator = self._estimator.copy({self._estimator.maxDepth: depth})
        return GrownForest(estimator, self._trees, self._arities, self._edges)

    def to_mllib(self, spark: SparkSession) -> RandomForestClassificationModel:
        """Convert to an MLlib model, which can be saved and exposes feature importances."""
        return to_mllib_model(
            spark, self._estimator, self._pruned(), self._arities, self._edges
        )

    def _pruned(self) -> list[list[Node]]:
        return [
            prune_tree(nodes, self._estimator.getMaxDepth()) for nodes in self._trees
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bin_edges = self._edges
        num_features = len(self._arities)
        num_bins = self._estimator.getMaxBins()
        num_classes = len(self._trees[0][0].counts)
        broadcast_trees = dataset.sparkSession.sparkContext.broadcast(
            [
                (_flatten_tree(nodes, num_bins), _class_probabilities(nodes))
                for nodes in self._pruned()
            ]
        )

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = [
                (_make_router(flat_tree), probs)
                for flat_tree, probs in broadcast_trees.value
            ]
            for batch in batches:
                flat_rows = (
                    np.column_stack(_bin_features(batch, bin_edges, num_features))
                    .astype(np.uint16)
                    .ravel()
                )
                row_offsets = np.arange(len(batch)) * num_features
                votes = np.zeros((len(batch), num_classes))
                for route, probs in trees:
                    votes += _take_unchecked(probs, route(flat_rows, row_offsets))
                yield pa.array(votes.argmax(axis=1).astype(float))

        feature_array = _vector_as_array(dataset, self._estimator.getFeaturesCol())
        predictions = F.arrow_udf(score, "double")(feature_array)
        return dataset.withColumn(self._estimator.getPredictionCol(), predictions)


def fit_large_forest(
    estimator: RandomForestClassifier, train_df: DataFrame, size: int, num_classes: int
) -> GrownForest:
    """Fit a random forest to ``train_df``, which has ``size`` rows.

    The tree count, depth, bins and seed come from ``estimator``. Training follows MLlib's defaults:
    a bootstrap sample per tree, sqrt feature subsampling per node, and Gini impurity. The random
    draws differ from MLlib's, but likewise depend only on the seed and the partitioning and row
    order of ``train_df``.
    """
    arities = _arities(train_df.schema[estimator.getFeaturesCol()].metadata["ml_attr"])
    labeled_df = train_df.select(
        _vector_as_array(train_df, estimator.getFeaturesCol()).alias("values"),
        F.col(estimator.getLabelCol()).alias("label"),
    )
    bin_edges = _bin_edges(
        labeled_df, size, arities, estimator.getMaxBins(), estimator.getSeed()
    )
    dtype = np.min_scalar_type(max(estimator.getMaxBins(), num_classes))
    blocks = _blocks(labeled_df, size, bin_edges, len(arities), dtype).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        trees = _grow_trees(blocks, estimator, arities, num_classes)
    finally:
        blocks.unpersist()
    return GrownForest(estimator, trees, arities, bin_edges)


def load_forest(
    spark: SparkSession, model: RandomForestClassificationModel, path: str
) -> GrownForest:
    """Load the forest from the MLlib model saved at ``path``, regardless of how it was trained."""
    params = {param.name: value for param, value in model.extractParamMap().items()}
    forest_data = read_trees(spark, path, model.numFeatures, model.getMaxBins())
    return GrownForest(RandomForestClassifier(**params), *forest_data)


def _vector_as_array(df: DataFrame, vector_col: str) -> Column:
    """Return an assembled vector as an array, skipping assembly if every slot is also a column."""
    attributes = df.schema[vector_col].metadata["ml_attr"]
    attr_groups = attributes["attrs"].values()
    name_by_index = {
        attr["idx"]: attr.get("name") for group in attr_groups for attr in group
    }
    names = [name_by_index.get(feature) for feature in range(attributes["num_attrs"])]
    if set(names) <= set(df.columns):
        return F.array(*(F.col(name).cast("double") for name in names))
    return vector_to_array(F.col(vector_col))


def _arities(attributes: dict) -> list[int]:
    """Return the number of categories of each feature, or 0 for a numeric feature."""
    attrs_by_type = attributes["attrs"]
    arity_by_index = {
        attr["idx"]: len(attr["vals"]) for attr in attrs_by_type.get("nominal", [])
    }
    arity_by_index |= {attr["idx"]: 2 for attr in attrs_by_type.get("binary", [])}
    return [
        arity_by_index.get(feature, 0) for feature in range(attributes["num_attrs"])
    ]


def _bin_edges(
    df: DataFrame, size: int, arities: list[int], bins: int, seed: int
) -> dict[int, np.ndarray]:
    """Compute approximately equal-frequency bin edges for each numeric feature."""
    numeric_features = [feature for feature, arity in enumerate(arities) if not arity]
    numeric_df = df.select(*(F.col("values")[feature] for feature in numeric_features))
    columns = numeric_df.sample(min(_QUANTILE_ROWS / size, 1.0), seed).toArrow().columns
    bin_edges = {}
    for feature, column in zip(numeric_features, columns):
        values, counts = np.unique(column.to_numpy(), return_counts=True)
        split_indices = np.arange(len(values) - 1)
        if len(values) > bins:
            target_ranks = np.arange(1, bins) * len(column) / bins
            split_indices = np.unique(
                np.interp(target_ranks, counts.cumsum()[:-1], split_indices)
                .round()
                .astype(int)
            )
        bin_edges[feature] = (values[split_indices] + values[split_indices + 1]) / 2
    return bin_edges


def _bin_features(
    vectors: pa.Array, bin_edges: dict[int, np.ndarray], features: int
) -> list[np.ndarray]:
    """Convert each feature to bin indices. Categorical values are used as indices directly."""
    columns = vectors.flatten().to_numpy().reshape(-1, features).T
    return [
        bin_edges[i].searchsorted(c) if i in bin_edges else c
        for i, c in enumerate(columns)
    ]


def _blocks(
    df: DataFrame,
    size: int,
    bin_edges: dict[int, np.ndarray],
    features: int,
    kind: np.dtype,
) -> RDD[Block]:
    """Bin all rows into evenly partitioned blocks. Block placement does not affect the counts."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _bin_features(batch["values"], bin_edges, features)
            binned = np.column_stack([*columns, batch["label"].to_numpy()]).astype(kind)
            yield pa.RecordBatch.from_pydict({"bins": [binned.tobytes()]})

    def to_blocks(partition_id: int, chunks: Iterable[tuple[bytes]]) -> Iterator[Block]:
        binned = np.frombuffer(b"".join(chunk for (chunk,) in chunks), kind).reshape(
            -1, features + 1
        )
        for block_index, start in enumerate(range(0, len(binned), _BLOCK_ROWS)):
            yield (partition_id, block_index), binned[start : start + _BLOCK_ROWS]

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = parallelism * math.ceil(size / (parallelism * _TASK_ROWS))
    blocks = df.mapInArrow(bin_batches, "bins binary").rdd.mapPartitionsWithIndex(
        to_blocks
    )
    num_input_partitions = blocks.getNumPartitions()
    return blocks.partitionBy(
        num_tasks, lambda key: key[0] + key[1] * num_input_partitions
    )


def _grow_trees(
    blocks: RDD[Block],
    estimator: RandomForestClassifier,
    arities: list[int],
    num_classes: int,
) -> list[list[Node]]:
    """Grow the trees breadth-first and return each tree's nodes, parents before children."""
    seed = estimator.getSeed() % 2**64
    num_bins = estimator.getMaxBins()
    trees = [[Node(depth=0)] for _ in range(estimator.getNumTrees())]
    features_per_node = (
        math.ceil(math.sqrt(len(arities))) if len(trees) > 1 else len(arities)
    )
    max_nodes_per_pass = max(
        _MOST_COUNTERS // (features_per_node * num_classes * num_bins), 1
    )
    rng = np.random.default_rng(seed)

    def prepare_tree(nodes: list[Node]) -> dict:
        open_indices = np.flatnonzero([node.is_open for node in nodes])[
            :max_nodes_per_pass
        ]
        shuffled_features = rng.random((len(open_indices), len(arities))).argsort()
        return _flatten_tree(nodes, num_bins) | {
            "open": open_indices,
            "tried": shuffled_features[:, :features_per_node],
        }

    while active_ids := [
        i for i, nodes in enumerate(trees) if any(node.is_open for node in nodes)
    ]:
        flat_trees = {tree_id: prepare_tree(trees[tree_id]) for tree_id in active_ids}
        for tree_id, results in _split_open_nodes(
            blocks, flat_trees, arities, num_classes, seed
        ):
            nodes = trees[tree_id]
            for node_index, (counts, split) in zip(
                flat_trees[tree_id]["open"], results
            ):
                node = nodes[node_index]
                node.counts, node.is_open = counts, False
                if split:
                    node.feature, node.goes_right, *child_counts = split
                    node.left = len(nodes)
                    nodes += [
                        node.child(c, estimator.getMaxDepth()) for c in child_counts
                    ]
    return trees


def _flatten_tree(nodes: list[Node], bins: int) -> dict:
    """Flatten a tree's splits into arrays for broadcasting. Each leaf points to itself."""
    right_masks = b"".join(node.goes_right or bytes(bins) for node in nodes)
    return {
        "depth": nodes[-1].depth,
        "feature": np.array([node.feature for node in nodes]),
        "left": np.array(
            [node.left or node_index for node_index, node in enumerate(nodes)]
        ),
        "goes_right": np.frombuffer(right_masks, bool).reshape(-1, bins),
    }


def _class_probabilities(nodes: list[Node]) -> np.ndarray:
    counts = np.array([node.counts for node in nodes])
    return counts / counts.sum(axis=1, keepdims=True).clip(1)


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` for in-range indices. Wrapping is cheaper than bounds checking."""
    return table.take(indices, axis=0, mode="wrap")


def _make_router(flat_tree: dict) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that maps flattened rows, selected by offset, to their leaf node indices."""
    split_features = flat_tree["feature"]
    num_bins = flat_tree["goes_right"].shape[1]
    next_node = (flat_tree["left"][:, None] + flat_tree["goes_right"]).ravel()
    next_feature = split_features[next_node]
    next_offset = (next_node * num_bins).astype(np.min_scalar_type(len(next_node)))

    def route(flat_rows: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        # A transition is encoded as node * num_bins + the row's bin for that node's split feature.
        transition = _take_unchecked(
            flat_rows[split_features[0] :], row_offsets
        ).astype(np.intp)
        for _ in range(1, flat_tree["depth"]):
            indices = _take_unchecked(next_feature, transition)
            indices += row_offsets
            transition[:] = _take_unchecked(next_offset, transition) + _take_unchecked(
                flat_rows, indices
            )
        return _take_unchecked(next_node, transition)

    return route


def _split_open_nodes(
    blocks: RDD[Block],
    flat_trees: dict[int, dict],
    arities: list[int],
    num_classes: int,
    seed: int,
) -> list[tuple[int, list[tuple]]]:
    """Compute `_best_split` for each open node listed in ``flat_trees`` in one pass over the data."""
    broadcast_trees = blocks.context.broadcast(flat_trees)

    def build_histograms(
        partition: Iterable[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        if local_blocks := list(partition):
            for tree_id, flat_tree in broadcast_trees.value.items():
                yield tree_id, _histograms(
                    local_blocks, flat_tree, num_classes, (seed, tree_id + 1)
                )

    def merge_histograms(acc: np.ndarray, histograms: np.ndarray) -> np.ndarray:
        return np.add(acc, histograms, dtype=np.int64)

    def find_best_splits(entry: tuple[int, np.ndarray]) -> tuple[int, list[tuple]]:
        tree_id, histograms = entry
        node_stats = zip(histograms, broadcast_trees.value[tree_id]["tried"].tolist())
        return tree_id, [
            _best_split(counts, candidates, arities)
            for counts, candidates in node_stats
        ]

    num_tasks = min(len(flat_trees), blocks.getNumPartitions())
    try:
        totals = blocks.mapPartitions(build_histograms).reduceByKey(
            merge_histograms, num_tasks, partitionFunc=int
        )
        return totals.map(find_best_splits).collect()
    finally:
        broadcast_trees.destroy()


def _histograms(
    blocks: list[Block], flat_tree: dict, num_classes: int, seed: tuple[int, int]
) -> np.ndarray:
    """Count a tree's bootstrap sample by open node, candidate feature, class and bin."""
    num_nodes, num_bins = flat_tree["goes_right"].shape
    num_open_nodes, features_per_node = flat_tree["tried"].shape
    route = _make_router(flat_tree)
    # Rows that reach a node not being split in this pass go to an extra slot, which is discarded.
    node_offsets = np.full(num_nodes, num_open_nodes * num_classes * num_bins, np.int32)
    node_offsets[flat_tree["open"]] = np.arange(num_open_nodes) * num_classes * num_bins
    candidate_features = np.zeros((features_per_node, num_nodes), np.intp)
    candidate_features[:, flat_tree["open"]] = flat_tree["tried"].T

    totals = np.zeros(
        (features_per_node, (num_open_nodes + 1) * num_classes * num_bins), np.int32
    )
    generators = [np.random.PCG64([*seed, *key]) for key, _ in blocks]
    for generator, (_, block) in zip(generators, blocks):
        flat_rows = block.ravel()
        num_columns = block.shape[1]
        row_offsets, weights = _bootstrap(len(block), generator)
        row_offsets *= num_columns
        node_indices = route(flat_rows, row_offsets)
        counter_offsets = _take_unchecked(node_offsets, node_indices)
        counter_offsets += _take_unchecked(
            flat_rows[num_columns - 1 :], row_offsets
        ) * np.int32(num_bins)
        for counters, feature_by_node in zip(totals, candidate_features):
            indices = _take_unchecked(feature_by_node, node_indices)
            indices += row_offsets
            np.add.at(
                counters, counter_offsets + _take_unchecked(flat_rows, indices), weights
            )
    return totals.reshape(features_per_node, -1, num_classes, num_bins).swapaxes(0, 1)[
        :num_open_nodes
    ]


def _bootstrap(
    num_rows: int, generator: np.random.BitGenerator
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a Poisson bootstrap sample and return the sampled row indices and their weights."""
    bits = generator.random_raw(math.ceil(num_rows / 4)).view(np.uint16)[:num_rows]
    indices = np.flatnonzero(bits >= _LEAST_DRAWN_BITS)
    return indices, _take_unchecked(
        _TIMES_DRAWN, _take_unchecked(bits, indices)
    ).astype(np.int32)


def _best_split(histograms: np.ndarray, tried: list[int], arities: list[int]) -> tuple:
    """Return a node's class counts and the split that minimizes Gini impurity.

    The split is (feature, mask of bins that go right, left class counts, right class counts), or
    None if no split reduces impurity.
    """
    class_counts = histograms[0].sum(axis=1, dtype=float)
    # The tolerance prevents floating-point error from being counted as a gain.
    split = None
    best_purity = _weighted_purity(class_counts) * (1 + 1e-12)
    for feature, counts in zip(tried, histograms.astype(float)):
        arity = arities[feature]
        num_bins = counts.shape[1]
        if arity and 2**arity - 2 <= num_bins:
            subsets = np.zeros((num_bins, 2 ** (arity - 1)))
            subsets[:arity] = (
                np.arange(2 ** (arity - 1)) >> np.arange(arity)[:, None]
            ) & 1
            left = counts @ subsets
        else:
            # If there are too many category subsets to enumerate, sort the categories by impurity.
            subsets, order = None, np.arange(num_bins)
            if arity:
                order = np.argsort(
                    -_weighted_purity(counts) / counts.sum(axis=0).clip(1),
                    kind="stable",
                )
            left = counts[:, order].cumsum(axis=1)
        right = class_counts[:, None] - left
        purities = _weighted_purity(left) + _weighted_purity(right)
        best = purities.argmax()
        if purities[best] > best_purity:
            best_purity = purities[best]
            goes_right = (
                order.argsort() > best if subsets is None else subsets[:, best] == 0
            )
            split = (
                feature,
                goes_right.tobytes(),
                left[:, best].tolist(),
                right[:, best].tolist(),
            )
    return class_counts.tolist(), split


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Return row count * (1 - Gini impurity), given class counts along the first axis."""
    return (counts * counts).sum(axis=0) / np.maximum(counts.sum(axis=0), 1)
