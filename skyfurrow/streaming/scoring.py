"""Streaming prediction of event types for events whose type is missing or invalid."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyfurrow.functions.telemetry import is_event_type
from skyfurrow.ml.classifier import (
    PREDICTION,
    load_model,
    predict,
    save_model,
    train_classifier,
)
from skyfurrow.ml.features import FEATURES, LABEL
from skyfurrow.operators.cleaning import drop_incomplete, filter_by_event_type
from skyfurrow.schema import EVENT_COLUMNS, KNOWN_EVENT_TYPES, to_ddl
from skyfurrow.sources import folders
from skyfurrow.streaming.live import with_trigger

_SCORING_COLUMNS = {
    **{name: EVENT_COLUMNS[name] for name in (LABEL, *FEATURES)},
    "received_at": "timestamp_ntz",
}


class EventTypePredictions:
    """Predictions for events of unknown type, appended by Spark's exactly-once file sink."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def ensure_model(self, history: DataFrame) -> PipelineModel:
        """Load the saved model, first training one on historical events if none exists.

        A restarted query therefore uses the same model, even if the history has grown.
        """
        path = f"{self._folder}/model"
        if not folders.exists(self._spark, f"{path}/_SUCCESS"):
            training_data = filter_by_event_type(
                drop_incomplete(history, FEATURES), *KNOWN_EVENT_TYPES
            )
            save_model(self._spark, train_classifier(training_data), path)
            folders.touch(self._spark, f"{path}/_SUCCESS")
        return load_model(self._spark, path)

    def follow(
        self, stream: DataFrame, model: PipelineModel, every: str | None = None
    ) -> StreamingQuery:
        """Score a stream from the last checkpoint, at an interval or once over available input."""
        unlabeled = drop_incomplete(stream, FEATURES).filter(
            F.isnull(LABEL) | ~is_event_type(*KNOWN_EVENT_TYPES)
        )
        writer = predict(model, unlabeled.select(*_SCORING_COLUMNS)).writeStream.format(
            "parquet"
        )
        writer = writer.option("checkpointLocation", f"{self._folder}/checkpoint")
        return with_trigger(writer, every).start(f"{self._folder}/scored")

    def read(self) -> DataFrame:
        """Return the events scored so far."""
        schema = to_ddl({**_SCORING_COLUMNS, PREDICTION: "string"})
        return self._spark.read.schema(schema).parquet(f"{self._folder}/scored")
