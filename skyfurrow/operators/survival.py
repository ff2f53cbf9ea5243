"""Survival analysis of flights to failure by drone model, used to set service intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfurrow.functions.telemetry import in_flight, is_event_type, is_worker
from skyfurrow.scaling.joins import join_lookup, with_group_aggregates
from skyfurrow.schema import DRONE_DISABLED, FLIGHT_KEYS
from skyfurrow.sources.scratch import materialize


def estimate_survival_by_model(
    events: DataFrame, missions: DataFrame, roster: DataFrame
) -> DataFrame:
    """Estimate each model's Kaplan-Meier curve over the number of flights to first failure.

    A drone that has not failed is ``censored`` at its last flight: it is in the risk set up to that
    flight and excluded afterwards. Flights are ordered by mission start time, and those without a
    start time are dropped. Drones with an unknown model are grouped under null.
    """
    failed = (F.count_if(is_event_type(DRONE_DISABLED)) > 0).alias("failed")
    flight_outcomes = (
        events.filter(in_flight() & is_worker()).groupBy(*FLIGHT_KEYS).agg(failed)
    )
    mission_starts = missions.select("mission_id", "started_at").dropna()
    flights = materialize(
        join_lookup(flight_outcomes, mission_starts, ["mission_id"], "inner")
    )

    flight_order = F.struct("started_at", "mission_id")
    failure = F.col("failure")
    first_failure = F.min(F.when(F.col("failed"), flight_order))
    with_first_failure = with_group_aggregates(
        flights, ["drone_id"], failure=first_failure
    )
    lifetimes = with_first_failure.groupBy("drone_id").agg(
        F.count_if(failure.isNull() | (flight_order <= failure)).alias("flight_no"),
        F.bool_or("failed").alias("failed"),
    )
    outcome_counts = (
        lifetimes.join(roster, "drone_id", "left")
        .groupBy("model", "flight_no")
        .agg(
            F.count_if("failed").alias("failures"),
            F.count_if(~F.col("failed")).alias("censored"),
        )
    )

    # Window partitions stay small: one row per distinct flight count, regardless of fleet size.
    model_window = Window.partitionBy("model")
    at_risk = F.sum(F.col("failures") + F.col("censored")).over(
        model_window.orderBy(F.desc("flight_no"))
    )
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(
        model_window.orderBy("flight_no")
    )
    risk_table = outcome_counts.select(
        "model", "flight_no", at_risk.alias("at_risk"), "failures", "censored"
    )
    return risk_table.withColumn("survival", survival)
