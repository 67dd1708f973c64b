"""Detect miscalibrated devices.

No calibration reference is available. However, cargo is kept near the midpoint of its safe range, so a device whose
readings consistently deviate from that midpoint over several legs is probably biased.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.functions.exact import (
    abs_mean_at_least,
    mean_to_hundredths,
    to_millionths,
)
from thermoline.operators.relational import join_without_sort
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.sources.scratch import materialize

DRIFT_STATUS_COLUMNS = (
    "device_id",
    "legs_observed",
    "avg_deviation_c",
    "is_drift_flagged",
)


def with_midpoint_offset(readings: DataFrame) -> DataFrame:
    """Add the signed `deviation_from_midpoint_c` to Celsius readings that include their leg's safe range."""
    midpoint = F.expr("0.5D * (safe_temp_min_c + safe_temp_max_c)")
    return readings.withColumn(
        "deviation_from_midpoint_c", F.expr("temperature_value_c") - midpoint
    )


def midpoint_offsets(measured_readings: DataFrame) -> DataFrame:
    """Return the midpoint offsets of measured readings whose shipment references a listed product."""
    return measured_readings.filter("has_listed_product").select(
        "reading_id", "device_id", "leg_id", "reading_ts", "deviation_from_midpoint_c"
    )


def offset_aggregates() -> list[Column]:
    """Return the count and sum for an exact mean offset. Both are additive and roll up from legs or days to devices."""
    return [
        F.count("deviation_from_midpoint_c").alias("offset_readings"),
        F.sum(to_millionths("deviation_from_midpoint_c")).alias("offset_millionths"),
    ]


def drift_status_columns(rules: Rules) -> dict[str, Column]:
    """The shown mean and the verdict, from `legs_observed` and `offset_totals`. The unrounded mean decides."""
    is_biased = abs_mean_at_least(
        "offset_millionths", "offset_readings", rules.drift_limit_c
    )
    return {
        "avg_deviation_c": mean_to_hundredths("offset_millionths", "offset_readings"),
        "is_drift_flagged": F.expr(f"legs_observed >= {rules.drift_min_legs}")
        & is_biased,
    }


def aggregate_offsets_per_leg(
    measured_readings: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Return one row per leg and device with its `readings` count, `offset_aggregates` and any `extra_aggregates`."""
    return measured_readings.groupBy("leg_id", "device_id").agg(
        F.expr("count(*) AS readings"),
        F.expr("bool_or(has_listed_product) AS has_listed_product"),
        *offset_aggregates(),
        *extra_aggregates,
    )


def detect_device_drift(
    leg_offsets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up the output of `aggregate_offsets_per_leg` to totals and a drift status for every device.

    Only legs with a listed product count toward the drift status.
    """
    totals = leg_offsets.groupBy("device_id").agg(
        F.expr("sum(readings) AS readings"),
        F.expr("count_if(has_listed_product) AS legs_observed"),
        F.expr(
            "sum(offset_readings) FILTER (WHERE has_listed_product) AS offset_readings"
        ),
        F.expr(
            "sum(offset_millionths) FILTER (WHERE has_listed_product) AS offset_millionths"
        ),
    )
    return totals.withColumns(drift_status_columns(rules))


def device_drift(leg_offsets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the drift status of each device with an observed leg. Readings are weighted equally across legs."""
    return (
        detect_device_drift(leg_offsets, rules)
        .filter("legs_observed > 0")
        .select(*DRIFT_STATUS_COLUMNS)
    )


def flag_drifted(rows: DataFrame, drift: DataFrame) -> DataFrame:
    """Add `is_drift_flagged` for each row's device, defaulting to false if it has no status. All rows are kept."""
    # Materializing the flagged ids gives the planner their size, so it can broadcast a small set and avoid a shuffle.
    flagged_devices = materialize(
        drift.filter("is_drift_flagged").select("device_id", "is_drift_flagged")
    )
    joined = join_without_sort(rows, flagged_devices, "device_id")
    return joined.selectExpr(
        *rows.columns, "is_drift_flagged IS TRUE AS is_drift_flagged"
    )


def compute_and_flag_drift(
    measured_readings: DataFrame, columns: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return `columns` for all measured readings, plus `is_drift_flagged` computed from those same readings.

    Drift detection needs a separate pass, so the readings are materialized to avoid cleaning them twice.
    """
    drift_input_columns = (
        "leg_id",
        "device_id",
        "has_listed_product",
        "deviation_from_midpoint_c",
    )
    materialized = materialize(
        measured_readings.select(*dict.fromkeys([*columns, *drift_input_columns]))
    )
    return flag_drifted(
        materialized, device_drift(aggregate_offsets_per_leg(materialized), rules)
    ).select(*columns, "is_drift_flagged")
