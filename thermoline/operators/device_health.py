"""Device health over time: drift status history, failure trends and double bookings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.times import MICROSECONDS_PER_DAY, elapsed
from thermoline.functions.verdicts import sum_columns
from thermoline.operators.drift import drift_status_columns, offset_aggregates
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.relational import join_aggregate
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.sources.scratch import materialize


def drift_verdict_history(
    offsets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each device's drift status as of every day on which it reported, and whether it changed that day.

    The window functions run over daily aggregates, so even a high-volume device contributes only one row per day.
    """
    cumulative_columns = ("legs_observed", "offset_readings", "offset_millionths")
    daily_totals = (
        offsets.dropna(subset=["device_id", "reading_ts"])
        .groupBy("leg_id", "device_id", F.expr("to_date(reading_ts) AS as_of_date"))
        .agg(*offset_aggregates())
        .withColumn(
            "first_date",
            F.min("as_of_date").over(Window.partitionBy("leg_id", "device_id")),
        )
        .groupBy("device_id", "as_of_date")
        .agg(
            F.expr("count_if(as_of_date = first_date) AS legs_observed"),
            *sum_columns(*cumulative_columns[1:]),
        )
    )
    device_window = Window.partitionBy("device_id").orderBy("as_of_date")
    return (
        daily_totals.withColumns(
            {column: F.sum(column).over(device_window) for column in cumulative_columns}
        )
        .withColumns(drift_status_columns(rules))
        .fillna({"is_drift_flagged": False})
        .withColumn(
            "verdict_changed",
            F.lag("is_drift_flagged", 1, False).over(device_window)
            != F.col("is_drift_flagged"),
        )
        .drop("offset_readings", "offset_millionths")
    )


def sensor_failure_trend(
    offsets: DataFrame, rules: Rules = DEFAULT_RULES, horizon_days: int = 30
) -> DataFrame:
    """Fit a linear trend to each device's offsets and flag those within the drift limit but projected to reach it."""
    limit = rules.drift_limit_c
    return (
        _line_sums(
            offsets.dropna(
                subset=["device_id", "reading_ts", "deviation_from_midpoint_c"]
            )
        )
        .withColumn(
            "slope",
            F.expr(
                "IF(has_two_times, try_divide(xy - x * y / n, xx - x * x / n), NULL)"
            ),
        )
        .withColumn("level", F.expr("(y - slope * x) / n"))
        .withColumn("outlook", F.expr(f"level + {horizon_days} * slope"))
        .selectExpr(
            "device_id",
            "n AS readings",
            "legs_observed",
            "last_reading_ts",
            "slope AS slope_c_per_day",
            "level AS current_offset_c",
            "outlook AS projected_offset_c",
            f"(legs_observed >= {rules.drift_min_legs} AND abs(level) < {limit} AND abs(outlook) >= {limit}) IS TRUE"
            " AS is_trending",
        )
    )


def device_double_booking(legs: DataFrame) -> DataFrame:
    """For each leg, count the other legs that use the same device at the same time.

    Overlapping legs are those that start before it ends, excluding itself and those that have ended by the time it
    starts. Both numbers are running counts over the device's start and end events, which avoids a self-join.
    """
    booking_columns = ("leg_id", "device_id", "leg_start_ts", "leg_end_ts")
    # End events sort before start events at the same timestamp, so back-to-back legs do not overlap.
    events = legs.filter(
        "device_id IS NOT NULL AND leg_end_ts > leg_start_ts"
    ).selectExpr(
        *booking_columns,
        "stack(2, leg_start_ts, true, leg_end_ts, false) AS (moment, is_start)",
    )
    return (
        OrderedGroups.of(events, "device_id", ["moment", "is_start"])
        .with_running(
            started=("sum", "int(is_start)"), ended=("sum", "int(NOT is_start)")
        )
        .rows()
        .groupBy(*booking_columns)
        .agg(F.expr("sum(IF(is_start, -ended, started)) - 1 AS overlapping_legs"))
    )


def _line_sums(offsets: DataFrame) -> DataFrame:
    """Compute per-device sums for a least-squares regression of offset (y) on days since the last reading (x).

    Days counted from a distant origin would lose precision when squared. Moments are therefore computed per leg and
    day, relative to that day's midnight, and these few rows are then shifted to the device's last reading.
    """
    daily_stats = materialize(
        offsets.withColumn(
            "midnight", F.expr("CAST(to_date(reading_ts) AS TIMESTAMP_NTZ)")
        )
        .withColumn(
            "time",
            elapsed("1 MICROSECOND", "midnight", "reading_ts") / MICROSECONDS_PER_DAY,
        )
        .groupBy("leg_id", "device_id", "midnight")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("min(reading_ts) AS first_ts"),
            F.expr("max(reading_ts) AS last_ts"),
            F.expr("avg(time) AS mean_time"),
            F.expr("avg(deviation_from_midpoint_c) AS mean_y"),
            F.expr("var_pop(time) AS variance"),
            F.expr("covar_pop(time, deviation_from_midpoint_c) AS covariance"),
        )
    )
    device_stats = daily_stats.groupBy("device_id").agg(
        F.expr("count(DISTINCT leg_id) AS legs_observed"),
        F.expr("max(last_ts) AS last_reading_ts"),
        F.expr("min(first_ts) < max(last_ts) AS has_two_times"),
    )
    shift_days = (
        elapsed("1 MICROSECOND", "last_reading_ts", "midnight") / MICROSECONDS_PER_DAY
    )
    return (
        join_aggregate(daily_stats, device_stats, "device_id", "inner")
        .withColumn("mean_x", shift_days + F.col("mean_time"))
        .groupBy(*device_stats.columns)
        .agg(
            F.expr("sum(readings) AS n"),
            F.expr("sum(readings * mean_x) AS x"),
            F.expr("sum(readings * mean_y) AS y"),
            F.expr("sum(readings * (variance + mean_x * mean_x)) AS xx"),
            F.expr("sum(readings * (covariance + mean_x * mean_y)) AS xy"),
        )
    )
