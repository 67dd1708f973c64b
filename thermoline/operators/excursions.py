"""Temperature excursion analysis: episodes, spoilage alerts and per-reading disposition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.operators.cleaning import build_leg_timelines
from thermoline.operators.drift import flag_drifted, compute_and_flag_drift
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.scoring import EXPOSED_MINUTES, compute_reading_metrics
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.sources.scratch import materialize


def with_reading_positions(timelines: OrderedGroups) -> OrderedGroups:
    """Add `place`, the 1-based position of each timestamped reading within its leg.

    Call this before joining to the legs to reuse the sort that computes the intervals. Calling it after the join
    requires another sort, when the rows are at their widest.
    """
    return timelines.with_running(place=("sum", "IF(reading_ts IS NULL, 0, 1)"))


def filter_excursion_readings(
    intervals: OrderedGroups, drift: DataFrame
) -> OrderedGroups:
    """Return leg timelines of the timestamped, out-of-range readings that are not drift-flagged.

    Out-of-range readings are rare, so they are selected before the drift flags are joined. `place` is each reading's
    position among all readings of its leg, and is reused if `with_reading_positions` already added it to `intervals`.
    """
    numbered_df = (
        intervals
        if "place" in intervals.frame.columns
        else with_reading_positions(intervals)
    ).rows()
    out_of_range_df = numbered_df.filter(
        "reading_ts IS NOT NULL AND deviation_c > 0"
    ).selectExpr(
        "leg_id",
        "shipment_id",
        "product_id",
        "device_id",
        "reading_id",
        "reading_ts",
        "place",
        "deviation_c",
        f"nvl({EXPOSED_MINUTES}, 0) AS minutes",
    )
    return build_leg_timelines(
        materialize(flag_drifted(out_of_range_df, drift).filter("NOT is_drift_flagged"))
    )


def excursion_episodes(excursions: OrderedGroups) -> DataFrame:
    """Return one row per run of consecutive readings from `filter_excursion_readings`.

    Any other reading ends a run; a time gap does not.
    """
    numbered = excursions.with_previous("place", "prev_place").with_running(
        episode_no=("sum", "IF(place = prev_place + 1, 0, 1)")
    )
    return (
        numbered.rows()
        .groupBy("leg_id", "episode_no")
        .agg(
            F.expr("min(reading_ts) AS start_ts"),
            F.expr("max(reading_ts) AS last_reading_ts"),
            F.expr("count(*) AS readings"),
            F.expr("sum(minutes) AS minutes"),
            F.expr("max(deviation_c) AS peak_deviation_c"),
        )
    )


def spoilage_alerts(
    excursions: OrderedGroups, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the reading at which each at-risk leg's cumulative time out of range first exceeded the threshold."""
    threshold = rules.risk_threshold_minutes
    return (
        excursions.with_running(minutes_at_trigger=("sum", "minutes"))
        .rows()
        .filter(
            f"minutes_at_trigger > {threshold} AND minutes_at_trigger - minutes <= {threshold}"
        )
        .selectExpr(
            "leg_id",
            "shipment_id",
            "product_id",
            "reading_id AS trigger_reading_id",
            "reading_ts AS trigger_ts",
            "minutes_at_trigger",
        )
    )


def reading_disposition(
    marked_readings: OrderedGroups,
    legs: DataFrame,
    safe_ranges: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label each raw reading with its first drop reason, or with its range status if it was not dropped.

    `marked_readings` must already have the `is_duplicate` flag.
    """
    known_legs = legs.selectExpr("leg_id", "true AS has_leg").join(
        safe_ranges, "leg_id", "left"
    )
    drop_reason_sql = """CASE
        WHEN is_duplicate THEN 'duplicate'
        WHEN has_leg IS NULL THEN 'no_leg'
        WHEN shipment_id IS NULL THEN 'no_shipment'
    END"""
    range_status_sql = """CASE
        WHEN deviation_c IS NULL THEN 'no_range'
        WHEN temperature_value IS NULL THEN 'no_value'
        WHEN deviation_c > 0 THEN 'out_of_range'
        ELSE 'in_range'
    END"""
    metrics = compute_reading_metrics(marked_readings, known_legs, "left").with_columns(
        dropped=F.expr(drop_reason_sql),
        counted=F.expr(range_status_sql),
        has_listed_product=F.expr("has_listed_product AND NOT is_duplicate"),
        deviation_from_midpoint_c=F.expr(
            "IF(is_duplicate, NULL, deviation_from_midpoint_c)"
        ),
    )
    id_cols = ["reading_id", "leg_id", "device_id"]
    return compute_and_flag_drift(
        metrics.rows(), [*id_cols, "dropped", "counted"], rules
    ).selectExpr(
        *id_cols,
        "nvl(dropped, IF(is_drift_flagged, 'drift_excluded', counted)) AS disposition",
    )
