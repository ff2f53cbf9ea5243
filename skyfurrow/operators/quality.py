"""Data quality checks for validating a load before downstream use."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfurrow.functions.telemetry import has_valid_battery, is_event_type
from skyfurrow.functions.values import finite_or_null, null_to_zero
from skyfurrow.operators.cleaning import select_event_columns, replace_nan_with_null
from skyfurrow.scaling.joins import join_lookup
from skyfurrow.scaling.ordered import OrderedGroups
from skyfurrow.schema import (
    DRONE_DISABLED,
    ZONE_DISCOVERED,
    EVENT_COLUMNS,
    FINISHED_STATE_BY_MODE,
    KNOWN_EVENT_TYPES,
    NO_ZONE_ID,
    SCOUT_ID,
    STATES_BY_TYPE,
)
from skyfurrow.sources.scratch import materialize
from skyfurrow.sources.tables import create_literal_table


def build_violation_conditions() -> dict[str, Column]:
    """Build the violation predicate for each telemetry rule, assuming events contain no NaNs.

    Only the ``complete`` rule flags missing values; the other predicates are not true for nulls.
    """
    state, mode = F.col("state"), F.col("mode")
    state_mismatches = [
        is_event_type(event_type) & ~state.isin(*allowed)
        for event_type, allowed in STATES_BY_TYPE.items()
    ]
    mode_mismatches = [
        (state == finished) & (mode != expected)
        for expected, finished in FINISHED_STATE_BY_MODE.items()
    ]
    return {
        "complete": reduce(operator.or_, map(F.isnull, EVENT_COLUMNS)),
        "known_type": ~is_event_type(*KNOWN_EVENT_TYPES),
        "state_fits_type": reduce(operator.or_, state_mismatches),
        "state_fits_mode": reduce(operator.or_, mode_mismatches),
        "scout_only_discovers": (F.col("drone_id") == SCOUT_ID)
        & ~is_event_type(ZONE_DISCOVERED),
        "zone_sentinel": (F.col("zone_id") == NO_ZONE_ID)
        != is_event_type(DRONE_DISABLED),
        "known_mode": ~mode.isin(*FINISHED_STATE_BY_MODE),
        "battery_range": ~has_valid_battery(),
        "clocks_agree": F.col("mission_time") != F.col("timestamp"),
    }


def count_rule_violations(events: DataFrame) -> DataFrame:
    """Compute the count and share of events that violate each rule in a single scan."""
    conditions = build_violation_conditions()
    counts = replace_nan_with_null(events).agg(
        F.count("*").alias("total"),
        *(F.count_if(condition).alias(rule) for rule, condition in conditions.items()),
    )
    per_rule = counts.unpivot("total", list(conditions), "rule", "violations")
    return per_rule.select(
        "rule", "violations", F.try_divide("violations", "total").alias("share")
    )


def profile_columns(events: DataFrame) -> DataFrame:
    """Compute the null, NaN and exact distinct counts and the value range of each event column.

    Columns are unpivoted and counted by value in one narrow aggregation, because ten
    ``count(distinct)`` expressions would shuffle ten full copies of every row.
    """
    value_columns = {"whole": "bigint", "real": "double", "text": "string"}

    def build_value_struct(name: str, dtype: str) -> Column:
        widened_type = "bigint" if dtype == "int" else dtype
        values = [
            F.expr(
                f"CAST({f'`{name}`' if value_type == widened_type else 'NULL'} AS {value_type}) AS {value_column}"
            )
            for value_column, value_type in value_columns.items()
        ]
        return F.struct(F.lit(name).alias("column_name"), *values)

    unpivot_expr = F.inline(
        F.array(
            *(build_value_struct(name, dtype) for name, dtype in EVENT_COLUMNS.items())
        )
    )
    counts = (
        select_event_columns(events)
        .select(unpivot_expr)
        .groupBy("column_name", *value_columns)
        .count()
    )
    placeholders = create_literal_table(
        events.sparkSession,
        [(name,) for name in EVENT_COLUMNS],
        {"column_name": "string"},
    )

    is_null = reduce(operator.and_, map(F.isnull, value_columns))
    is_nan = F.isnan("real")
    numeric_value = F.coalesce(finite_or_null("real"), F.col("whole").cast("double"))
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            null_to_zero(F.sum(F.when(is_null, F.col("count")))).alias("nulls"),
            null_to_zero(F.sum(F.when(is_nan, F.col("count")))).alias("nans"),
            F.count_if(~is_null & ~is_nan).alias("distinct_values"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def reconcile_roster(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Classify every drone in the roster or the events as active, silent or unregistered."""
    drone_activity = (
        events.filter(F.isnotnull("drone_id"))
        .groupBy("drone_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("mission_id").alias("missions"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    registered = roster.select("drone_id", "swarm_id", F.lit(True).alias("registered"))
    status = (
        F.when(F.isnull("registered"), "unregistered")
        .when(F.isnull("events"), "silent")
        .otherwise("active")
    )
    return registered.join(drone_activity, "drone_id", "full").select(
        "drone_id",
        status.alias("status"),
        "swarm_id",
        null_to_zero("events").alias("events"),
        null_to_zero("missions").alias("missions"),
        "last_received_at",
    )


def reupload_changes(uploads: DataFrame) -> DataFrame:
    """Classify how the content of each re-upload differs from the previous version.

    Loading uses the latest upload, so a truncated or emptied current version means lost events.
    Versions are sorted without their content, which is joined back and compared only for re-uploads.
    """
    versions = uploads.select("file_name", "uploaded_at", "upload_id")
    history = OrderedGroups.of(versions, ["file_name"], ["uploaded_at", "upload_id"])
    reuploads = (
        history.with_previous()
        .with_next()
        .rows.filter(F.isnotnull("previous"))
        .select(
            "file_name",
            "upload_id",
            F.col("previous.upload_id").alias("replaced_upload_id"),
            F.isnull("next").alias("is_current"),
        )
    )
    both_ids = F.explode(F.array("upload_id", "replaced_upload_id")).alias("id")
    contents = uploads.select("upload_id", F.coalesce("content", F.lit(b""))).toDF(
        "id", "content"
    )
    version_contents = join_lookup(
        contents, materialize(reuploads.select("*", both_ids)), ["id"], "inner"
    )
    content_pairs = version_contents.groupBy(*reuploads.columns).agg(
        F.max(F.when(F.col("id") == F.col("upload_id"), F.col("content"))).alias("new"),
        F.max(
            F.when(F.col("id") == F.col("replaced_upload_id"), F.col("content"))
        ).alias("old"),
    )
    change_type = (
        F.when(F.col("new") == F.col("old"), "unchanged")
        .when(F.length("new") == 0, "emptied")
        .when(F.startswith("old", "new"), "cut_off")
        .when(F.startswith("new", "old"), "extended")
        .otherwise("corrected")
    )
    bytes_added = (
        (F.length("new") - F.length("old")).cast("bigint").alias("bytes_added")
    )
    return content_pairs.select(
        *reuploads.columns, change_type.alias("change"), bytes_added
    )
