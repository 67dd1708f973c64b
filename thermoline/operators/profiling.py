"""Data quality profiling for the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.times import elapsed
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.relational import Tables, join_aggregate, union_all

READING_CADENCE_MINUTES = 15


def profile_volumes(tables: Tables) -> DataFrame:
    """Return `table_name, n_rows, n_columns` for each table, computed in a single job."""
    tagged_df = union_all(
        df.selectExpr(f"{i} AS table_no") for i, df in enumerate(tables.values())
    )
    counts = tagged_df.selectExpr(
        *(f"count_if(table_no = {i}) AS rows_{i}" for i in range(len(tables)))
    )
    stack_args = (
        f"'{name}', rows_{i}, {len(df.columns)}L"
        for i, (name, df) in enumerate(tables.items())
    )
    return counts.selectExpr(
        f"stack({len(tables)}, {', '.join(stack_args)}) AS (table_name, n_rows, n_columns)"
    )


def profile_missing_refs(shipments: DataFrame) -> DataFrame:
    """Count shipments with a null `product_id`, a null `route_id`, or both."""
    return shipments.selectExpr(
        "count(*) AS shipments",
        "count_if(product_id IS NULL) AS missing_product",
        "count_if(route_id IS NULL) AS missing_route",
        "count_if(product_id IS NULL AND route_id IS NULL) AS missing_both",
    )


def profile_dropouts(
    deduped_readings: OrderedGroups,
    legs: DataFrame,
    cadence_minutes: int = READING_CADENCE_MINUTES,
) -> DataFrame:
    """Return each leg's expected, observed and missing reading counts at the given cadence, and its longest gap."""
    observed_df = (
        deduped_readings.with_previous("reading_ts", "prev_reading_ts")
        .rows()
        .groupBy("leg_id")
        .agg(
            F.expr("count(*) AS observed_readings"),
            F.max(elapsed("1 MINUTE", "prev_reading_ts", "reading_ts")).alias(
                "longest_gap_minutes"
            ),
        )
    )
    expected_count = (
        elapsed(f"{cadence_minutes} MINUTES", "leg_start_ts", "leg_end_ts") + 1
    )
    expected_df = legs.withColumn(
        "expected_readings",
        F.when(F.expr("leg_end_ts >= leg_start_ts"), expected_count),
    )
    # A plain join would sort all legs, including those without readings, in the window's partitions, whose count is
    # based only on the number of readings.
    return (
        join_aggregate(expected_df, observed_df, "leg_id")
        .fillna({"observed_readings": 0})
        .selectExpr(
            "leg_id",
            "expected_readings",
            "observed_readings",
            "expected_readings - least(observed_readings, expected_readings) AS missing_readings",
            "longest_gap_minutes",
        )
    )


def profile_duplicates(marked_readings: DataFrame) -> DataFrame:
    """Return the raw reading count, duplicate count and duplicate share for each device."""
    return (
        marked_readings.groupBy("device_id")
        .agg(
            F.expr("count(*) AS raw_readings"),
            F.expr("count_if(is_duplicate) AS duplicate_readings"),
        )
        .withColumn("duplicate_share", F.expr("duplicate_readings / raw_readings"))
    )


def profile_drift(devices: DataFrame) -> DataFrame:
    """Summarize `detect_device_drift` output in one row: assessed and flagged devices, total and flagged readings."""
    return devices.selectExpr(
        "count_if(legs_observed > 0) AS devices_assessed",
        "count_if(is_drift_flagged) AS devices_flagged",
        "nvl(sum(readings), 0) AS readings",
        # Readings with a null device id are assessed as one group, but are never counted as flagged readings.
        "nvl(sum(IF(is_drift_flagged AND device_id IS NOT NULL, readings, 0)), 0) AS flagged_readings",
    )


def profile_out_of_sequence(events: DataFrame) -> DataFrame:
    """Return deduplicated delivery events ingested before their event time, with the lead in whole seconds."""
    return (
        events.filter("event_type = 'delivered' AND ingested_at < event_ts")
        .select("event_id", "shipment_id", "event_ts", "ingested_at")
        .distinct()
        .withColumn("lead_seconds", elapsed("1 SECOND", "ingested_at", "event_ts"))
    )
