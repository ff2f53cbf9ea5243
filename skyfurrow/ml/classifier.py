"""Random forest classifier that predicts an event's type from its telemetry."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    IndexToString,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.functions.values import DEFAULT_SEED
from skyfurrow.ml.features import CATEGORIES, FEATURES, LABEL, category_indexes
from skyfurrow.ml.large_forest import GrownForest, fit_large_forest, load_forest
from skyfurrow.ml.training import (
    MAX_CATEGORY_VALUES,
    finite_double_sql,
    validate_cardinality,
    settled,
)
from skyfurrow.settings import get_large_forest_threshold
from skyfurrow.sources import folders

PREDICTION = "predicted_type"

_DEFAULT_BINS = 32


@dataclass(frozen=True)
class Forest:
    """Input features and hyperparameters for the classifier.

    Training uses every row unless ``max_rows`` limits it to a sample. ``partitions`` is the number
    of training partitions; by default it depends only on the data, not on the cluster.
    """

    features: Sequence[str] = FEATURES
    trees: int = 50
    depth: int = 10
    seed: int = DEFAULT_SEED
    one_hot: bool = False
    max_rows: int | None = None
    partitions: int | None = None

    @property
    def categories(self) -> list[str]:
        """Names of the categorical features."""
        return [name for name in self.features if name in CATEGORIES]

    @property
    def magnitudes(self) -> list[str]:
        """Names of the numeric features."""
        return [name for name in self.features if name not in CATEGORIES]


def train_classifier(
    df: DataFrame, forest: Forest = Forest(), indexes: DataFrame | None = None
) -> PipelineModel:
    """Fit a pipeline that takes raw event columns and includes its category indexes.

    ``df`` must have no missing labels or features. ``indexes`` defaults to the
    `category_indexes` of ``df``. Every indexed label and category is encoded separately. If
    ``df`` is empty, the model predicts null.
    """
    examples = df.select(LABEL, *forest.features)
    with settled(examples, forest.max_rows, forest.partitions) as train_df:
        return fit_prepared(train_df, forest, indexes)


def train_scorer(
    df: DataFrame, forest: Forest = Forest(), indexes: DataFrame | None = None
) -> PipelineModel:
    """Fit a model with the same predictions as `train_classifier`, batch-scoring large forests."""
    examples = df.select(LABEL, *forest.features)
    with settled(examples, forest.max_rows, forest.partitions) as train_df:
        (model,) = fit_depths(train_df, forest, indexes, [forest.depth])
    return model


def fit_prepared(
    train_df: DataFrame, forest: Forest, indexes: DataFrame | None
) -> PipelineModel:
    """Fit like `train_classifier` on data already prepared by `settled`, or a filtered subset."""
    (model,) = fit_depths(train_df, forest, indexes, [forest.depth])
    return _to_mllib_pipeline(train_df.sparkSession, model)


def fit_depths(
    train_df: DataFrame,
    forest: Forest,
    indexes: DataFrame | None,
    depths: Sequence[int],
) -> list[PipelineModel]:
    """Fit one model per depth, like `fit_prepared`, for use with `predict` only."""
    size = train_df.count()
    if size == 0:
        null_prediction_sql = f"SELECT *, string(NULL) AS {PREDICTION} FROM __THIS__"
        return [
            PipelineModel([SQLTransformer(statement=null_prediction_sql)])
            for _ in depths
        ]
    indexed_cols = [LABEL, *forest.categories]
    if indexes is None:
        indexes = category_indexes(train_df, indexed_cols)
    category_values = _collect_category_values(indexes, indexed_cols)
    # MLlib needs at least as many rows as a feature has categories, including the unseen bucket.
    min_rows = max([2, *(len(category_values[name]) + 1 for name in forest.categories)])
    if size < min_rows:
        copies = F.explode(F.array_repeat(F.lit(0), math.ceil(min_rows / size)))
        train_df = train_df.withColumn("_copy", copies)
    return _fit_pipelines(train_df, size, forest, category_values, depths)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to a batch or streaming DataFrame with no missing features."""
    return model.transform(df).select(*df.columns, PREDICTION)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing model at ``path``."""
    _to_mllib_pipeline(spark, model).write().overwrite().save(
        folders.prepare_output_path(spark, path)
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model written by `save_model`."""
    return PipelineModel.load(folders.require_path(spark, path))


def load_scorer(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model with the same predictions as `load_model`, batch-scoring its forest."""
    return PipelineModel(
        [
            (
                load_forest(spark, stage, f"{path}/stages/*_{stage.uid}")
                if isinstance(stage, RandomForestClassificationModel)
                else stage
            )
            for stage in load_model(spark, path).stages
        ]
    )


def label_mapping(model: PipelineModel) -> list[str]:
    """Return the model's event types, ordered by label index."""
    decoder = model.stages[-1]
    return decoder.getLabels() if isinstance(decoder, IndexToString) else []


def feature_importances(
    model: PipelineModel, features: Sequence[str] = FEATURES
) -> dict[str, float]:
    """Return impurity-based feature importances for a forest trained without one-hot encoding."""
    for stage in model.stages:
        if isinstance(stage, RandomForestClassificationModel):
            return dict(
                zip(features, stage.featureImportances.toArray().tolist(), strict=True)
            )
    return dict.fromkeys(features, 0.0)


def _to_mllib_pipeline(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    if not any(isinstance(stage, GrownForest) for stage in model.stages):
        return model
    return PipelineModel(
        [s.to_mllib(spark) if isinstance(s, GrownForest) else s for s in model.stages]
    )


def _collect_category_values(
    indexes: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    category_values: dict[str, list[str]] = {name: [] for name in columns}
    predicate = F.col("column_name").isin(*columns) & (
        F.col("category_index") <= MAX_CATEGORY_VALUES
    )
    for row in sorted(
        indexes.filter(predicate).collect(), key=lambda row: row.category_index
    ):
        validate_cardinality(row.column_name, row.category_index + 1)
        category_values[row.column_name].append(row.value)
    return category_values


def _fit_pipelines(
    train_df: DataFrame,
    size: int,
    forest: Forest,
    category_values: dict[str, list[str]],
    depths: Sequence[int],
) -> list[PipelineModel]:
    feature_stages = _build_feature_stages(train_df, forest, category_values)
    label_indexer = StringIndexerModel.from_labels(
        category_values[LABEL], LABEL, "_label", "keep"
    )
    # With fewer than three classes, MLlib's model references the session, which cannot be
    # serialized for tasks.
    num_classes = max(len(category_values[LABEL]), 3)
    examples = PipelineModel([*feature_stages, label_indexer]).transform(train_df)
    estimator = RandomForestClassifier(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_prediction",
        rawPredictionCol="_votes",
        probabilityCol="_probability",
        numTrees=forest.trees,
        maxDepth=max(depths),
        maxBins=max(
            [
                _DEFAULT_BINS,
                *(len(category_values[name]) + 1 for name in forest.categories),
            ]
        ),
        cacheNodeIds=True,
        seed=forest.seed,
    )
    if size > get_large_forest_threshold(train_df.sparkSession):
        deepest_forest = fit_large_forest(estimator, examples, size, num_classes)
        models = [deepest_forest.cut(depth) for depth in depths]
    else:
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
        examples = examples.withMetadata("_label", label_metadata)
        models = [
            estimator.fit(examples, {estimator.maxDepth: depth}) for depth in depths
        ]
    decoder = IndexToString(
        inputCol="_prediction", outputCol=PREDICTION, labels=category_values[LABEL]
    )
    return [PipelineModel([*feature_stages, model, decoder]) for model in models]


def _build_feature_stages(
    train_df: DataFrame, forest: Forest, category_values: dict[str, list[str]]
) -> list[Transformer]:
    """Build the pipeline stages that transform raw columns into the ``_features`` vector."""
    categorical_cols = forest.categories
    # MLlib names each one-hot slot after its value and rejects empty names, hence the prefix.
    select_exprs = [f"concat('=', `{name}`) AS _{name}" for name in categorical_cols]
    select_exprs += [
        f"{finite_double_sql(name)} AS _{name}" for name in forest.magnitudes
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__")
    ]
    encoded_cols = {name: f"_{name}_index" for name in categorical_cols}
    for name, index_col in encoded_cols.items():
        values = [f"={value}" for value in category_values[name]]
        stages.append(
            StringIndexerModel.from_labels(values, f"_{name}", index_col, "keep")
        )
    if categorical_cols and forest.one_hot:
        vector_cols = {name: f"_{name}_vector" for name in categorical_cols}
        encoder = OneHotEncoder(
            inputCols=list(encoded_cols.values()), outputCols=list(vector_cols.values())
        )
        stages.append(encoder.fit(PipelineModel(stages).transform(train_df)))
        encoded_cols = vector_cols
    input_cols = [encoded_cols.get(name, f"_{name}") for name in forest.features]
    return [*stages, VectorAssembler(inputCols=input_cols, outputCol="_features")]
