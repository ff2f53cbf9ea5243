"""Decision trees over binned features, with conversion to and from MLlib's model format."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from skyfurrow.sources.folders import OwnedFolder
from skyfurrow.sources.scratch import get_checkpoint_dir

_MLLIB_SPLIT_FIELDS = {
    "featureIndex": pa.int32(),
    "leftCategoriesOrThreshold": pa.list_(pa.float64()),
    "numCategories": pa.int32(),
}
_MLLIB_NODE_FIELDS = {
    "id": pa.int32(),
    "prediction": pa.float64(),
    "impurity": pa.float64(),
    "impurityStats": pa.list_(pa.float64()),
    "rawCount": pa.int64(),
    "gain": pa.float64(),
    "leftChild": pa.int32(),
    "rightChild": pa.int32(),
    "split": pa.struct(_MLLIB_SPLIT_FIELDS),
}
_NO_SPLIT = (-1.0, -1, -1, (-1, [], -1))


@dataclass
class Node:
    """An entry in a tree's node list. A node is open until it is split or marked as a leaf.

    Its children are at indices ``left`` and ``left + 1``. For a leaf, ``left`` is 0.
    """

    depth: int
    counts: Sequence[float] = ()
    is_open: bool = True
    feature: int = 0
    goes_right: bytes = b""
    left: int = 0

    @property
    def prediction(self) -> int:
        """The most frequent class."""
        return self.counts.index(max(self.counts))

    @property
    def impurity(self) -> float:
        """The Gini impurity of the node."""
        total = sum(self.counts)
        return (
            1 - sum(count * count for count in self.counts) / total**2 if total else 0.0
        )

    def child(self, counts: Sequence[float], max_depth: int) -> "Node":
        """Create a child node, which is open unless it is pure or has reached ``max_depth``."""
        depth = self.depth + 1
        return Node(depth, counts, depth < max_depth and max(counts) < sum(counts))


def prune_tree(nodes: list[Node], max_depth: int) -> list[Node]:
    """Truncate a tree at ``max_depth`` and collapse subtrees whose leaves predict the same class."""
    pruned = [node for node in nodes if node.depth <= max_depth]
    for node_index, node in reversed(list(enumerate(pruned))):
        children = pruned[node.left : node.left + 2] if node.left else []
        if (
            not any(child.left for child in children)
            and len({c.prediction for c in children}) < 2
        ):
            pruned[node_index] = Node(node.depth, node.counts, is_open=False)
    return pruned


def to_mllib_model(
    spark: SparkSession,
    estimator: RandomForestClassifier,
    trees: list[list[Node]],
    arities: list[int],
    bin_edges: dict[int, np.ndarray],
) -> RandomForestClassificationModel:
    """Convert the trees to an MLlib model with the estimator's params.

    MLlib only accepts prebuilt trees from a saved model, so this writes and loads a temporary one.
    """
    dimensions = {"numFeatures": len(arities), "numClasses": len(trees[0][0].counts)}
    params = {param.name: value for param, value in estimator.extractParamMap().items()}

    def build_metadata(model_type: str, **fields: object) -> str:
        common_fields = {
            "uid": estimator.uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        class_name = (
            f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        )
        return json.dumps(
            {"class": class_name, "defaultParamMap": {}, **common_fields, **fields}
        )

    mllib_trees = [_to_mllib_nodes(nodes, arities, bin_edges) for nodes in trees]
    tree_ids = np.arange(len(trees), dtype=np.int32)
    tables = {
        ("metadata", "text"): {
            "value": [
                build_metadata(
                    "RandomForest", paramMap=params, numTrees=len(trees), **dimensions
                )
            ]
        },
        ("treesMetadata", "parquet"): {
            "treeID": tree_ids,
            "metadata": [build_metadata("DecisionTree", paramMap={})] * len(trees),
            "weights": np.ones(len(trees)),
        },
        ("data", "parquet"): {
            "treeID": tree_ids.repeat([len(rows) for rows in mllib_trees]),
            "nodeData": pa.array(
                [row for rows in mllib_trees for row in rows],
                pa.struct(_MLLIB_NODE_FIELDS),
            ),
        },
    }
    temp_dir = OwnedFolder(
        spark, f"{get_checkpoint_dir(spark)}/skyfurrow-{estimator.uid}"
    )
    try:
        for (name, file_format), columns in tables.items():
            df = spark.createDataFrame(pa.table(columns)).coalesce(1)
            df.write.save(f"{temp_dir.path}/{name}", file_format)
        return RandomForestClassificationModel.load(temp_dir.path)
    finally:
        temp_dir.remove()


def read_trees(
    spark: SparkSession, path: str, num_features: int, num_bins: int
) -> tuple[list[list[Node]], list[int], dict[int, np.ndarray]]:
    """Read the trees, arities and bin edges (the split thresholds) of a saved MLlib forest."""
    nodes_df = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.*", "nodeData.split.*"
    )
    rows_by_id = {
        (row["treeID"], row["id"]): row
        for row in nodes_df.drop("split").toArrow().to_pylist()
    }
    arities = [0] * num_features
    thresholds = [set() for _ in range(num_features)]
    for row in rows_by_id.values():
        if row["numCategories"] > 0:
            arities[row["featureIndex"]] = row["numCategories"]
        elif row["leftChild"] >= 0:
            thresholds[row["featureIndex"]].update(row["leftCategoriesOrThreshold"])
    bin_edges = {
        i: np.array(sorted(thresholds[i]))
        for i in range(num_features)
        if not arities[i]
    }

    @cache
    def build_right_mask(feature: int, *split_values: float) -> bytes:
        if arities[feature]:
            return np.isin(np.arange(num_bins), split_values, invert=True).tobytes()
        return (
            np.arange(num_bins) > bin_edges[feature].searchsorted(split_values[0])
        ).tobytes()

    def build_tree(tree_id: int) -> list[Node]:
        nodes, queue = [], [(0, 0)]
        for mllib_id, depth in queue:
            row = rows_by_id[tree_id, mllib_id]
            node = Node(depth, row["impurityStats"], is_open=False)
            if row["leftChild"] >= 0:
                node.feature, node.left = row["featureIndex"], len(queue)
                node.goes_right = build_right_mask(
                    node.feature, *row["leftCategoriesOrThreshold"]
                )
                queue += [(row["leftChild"], depth + 1), (row["rightChild"], depth + 1)]
            nodes.append(node)
        return nodes

    return (
        [
            build_tree(tree_id)
            for tree_id in sorted({tree_id for tree_id, _ in rows_by_id})
        ],
        arities,
        bin_edges,
    )


def _to_mllib_nodes(
    nodes: list[Node], arities: list[int], bin_edges: dict[int, np.ndarray]
) -> list[tuple]:
    """Convert a tree's nodes to MLlib's storage format, with ids assigned in pre-order."""
    rows = []

    def visit(node_index: int) -> tuple[int, float]:
        """Append a subtree and return its root's id and impurity weighted by row count."""
        node = nodes[node_index]
        mllib_id = len(rows)
        split = _NO_SPLIT
        row_count = sum(node.counts)
        impurity = node.impurity
        rows.append((mllib_id, node.prediction, impurity, node.counts, int(row_count)))
        if node.left:
            child_ids, weighted_impurities = zip(visit(node.left), visit(node.left + 1))
            arity = arities[node.feature]
            if arity:
                split_values = [
                    category
                    for category in range(arity)
                    if not node.goes_right[category]
                ]
            else:
                split_values = [bin_edges[node.feature][node.goes_right.index(1) - 1]]
            gain = max(impurity - sum(weighted_impurities) / row_count, 0.0)
            split = (gain, *child_ids, (node.feature, split_values, arity or -1))
        rows[mllib_id] += split
        return mllib_id, impurity * row_count

    visit(0)
    return rows
