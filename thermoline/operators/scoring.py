"""Score each leg for time out of range, spoilage risk and emissions.

Readings from miscalibrated devices must be excluded, but a device's drift status depends on all of its readings. To
avoid scanning the readings twice, they are pre-aggregated by leg and device. Drift status and leg scores are both
derived from that much smaller table, so a leg can be rescored after a status change without rereading its readings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.functions.temperature import distance_outside_range
from thermoline.functions.times import elapsed
from thermoline.operators.cleaning import normalize_units
from thermoline.operators.drift import (
    flag_drifted,
    aggregate_offsets_per_leg,
    with_midpoint_offset,
)
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.schemas import UNKNOWN

CONTEXT_COLUMNS = (
    "leg_id",
    "shipment_id",
    "leg_sequence",
    "device_id",
    "product_id",
    "route_id",
    "carrier_id",
    "ship_date",
    "leg_start_ts",
    "leg_end_ts",
    "planned_distance_km",
    "is_final_leg",
    "has_cold_chain_break",
    "has_missing_metadata",
)
RANGE_COLUMNS = (
    "leg_id",
    "shipment_id",
    "product_id",
    "carrier_id",
    "leg_end_ts",
    "safe_temp_min_c",
    "safe_temp_max_c",
    "has_listed_product",
)
FACT_COLUMNS = (
    *CONTEXT_COLUMNS,
    "minutes_out_of_range",
    "max_temp_deviation_c",
    "has_drift_affected_readings",
    "pct_readings_drift_flagged",
    "spoilage_risk_flag",
    "estimated_emissions_kg",
)

INTERVAL = "minutes_until_next_reading_or_leg_end"
# A reading's contribution to its leg's minutes out of range. A null interval stays null and is ignored by sum().
EXPOSED_MINUTES = f"IF(deviation_c > 0, IF({INTERVAL} < 0, 0, {INTERVAL}), 0)"


def leg_context(legs: DataFrame, shipments: DataFrame) -> DataFrame:
    """Enrich each leg with its shipment's date, carrier, product and route. Legs with no shipment are dropped."""
    return _with_shipment(legs, shipments).selectExpr(*CONTEXT_COLUMNS)


def join_safe_ranges(
    legs: DataFrame, shipments: DataFrame, products: DataFrame
) -> DataFrame:
    """Return `leg_context` plus the safe range and a flag for whether the shipment's product is in `products`."""
    ranges = products.selectExpr(
        "product_id", "safe_temp_min_c", "safe_temp_max_c", "true AS is_listed"
    )
    is_listed = "(names_product AND is_listed) IS TRUE AS has_listed_product"
    joined = _with_shipment(legs, shipments).join(ranges, "product_id", "left")
    return joined.selectExpr(
        *CONTEXT_COLUMNS, "safe_temp_min_c", "safe_temp_max_c", is_listed
    )


def leg_ranges(legs: DataFrame, shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Build the per-leg lookup used to enrich readings with foreign keys, leg end time and safe range."""
    return join_safe_ranges(legs, shipments, products).selectExpr(*RANGE_COLUMNS)


def range_deviation(readings: DataFrame) -> DataFrame:
    """Add `deviation_c`, the distance outside the safe range. Requires Celsius values and the safe range columns."""
    return readings.withColumn(
        "deviation_c",
        distance_outside_range(
            "temperature_value_c", "safe_temp_min_c", "safe_temp_max_c"
        ),
    )


def compute_reading_metrics(
    deduped: OrderedGroups, ranges: DataFrame, how: str = "inner"
) -> OrderedGroups:
    """Join readings to `leg_ranges`, and add their Celsius value, deviation and midpoint offset."""
    joined = deduped.join(ranges, how)
    return (
        joined.transform(normalize_units)
        .transform(range_deviation)
        .transform(with_midpoint_offset)
    )


def reading_intervals(deduped: OrderedGroups, ranges: DataFrame) -> OrderedGroups:
    """Apply `compute_reading_metrics` and add the whole minutes until the leg's next reading from any device.

    The last reading uses the leg's end time instead, so its interval is negative if it was taken after the leg ended.
    """
    metrics = compute_reading_metrics(
        deduped.with_next("reading_ts", "next_ts"), ranges
    )
    return metrics.with_columns(
        **{INTERVAL: elapsed("1 MINUTE", "reading_ts", "nvl(next_ts, leg_end_ts)")}
    )


def device_leg_totals(intervals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `reading_intervals` by leg and device into the totals needed for drift detection and scoring."""
    exposure = (
        F.expr(f"sum({EXPOSED_MINUTES}) AS exposed_minutes"),
        F.expr("max(deviation_c) AS peak_deviation_c"),
    )
    return aggregate_offsets_per_leg(intervals, *exposure, *extra_aggs)


def excursion_aggregates() -> list[Column]:
    """Return per-leg aggregate expressions for `device_leg_totals` rows that have an `is_drift_flagged` column.

    Minutes from a drifted device are excluded and are not reassigned to another device.
    """
    return [
        F.expr("sum(readings) AS total_readings"),
        F.expr("sum(IF(is_drift_flagged, readings, 0)) AS drift_flagged_readings"),
        F.expr("sum(IF(is_drift_flagged, 0, readings)) AS clean_readings"),
        F.expr("sum(IF(is_drift_flagged, 0, exposed_minutes)) AS minutes_out_of_range"),
        F.expr(
            "max(IF(is_drift_flagged, NULL, peak_deviation_c)) AS max_temp_deviation_c"
        ),
    ]


def leg_excursions(totals: DataFrame, drift: DataFrame) -> DataFrame:
    """Compute reading counts per leg, plus minutes out of range and maximum deviation excluding drifted devices."""
    return flag_drifted(totals, drift).groupBy("leg_id").agg(*excursion_aggregates())


def with_drift_coverage(legs: DataFrame) -> DataFrame:
    """Add a drift indicator and the fraction of readings excluded for drift to legs joined to their excursions."""
    return legs.withColumns(
        {
            "has_drift_affected_readings": F.expr(
                "(drift_flagged_readings > 0) IS TRUE"
            ),
            "pct_readings_drift_flagged": F.try_divide(
                "drift_flagged_readings", "total_readings"
            ),
        }
    )


def spoilage_risk(legs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `spoilage_risk_flag` to legs joined to their excursions. It is null if there is an `unscoreable_reason`."""
    exceeds_threshold = (
        f"(minutes_out_of_range > {rules.risk_threshold_minutes}) IS TRUE"
    )
    return legs.withColumn("unscoreable_reason", _unscoreable_reason(rules)).withColumn(
        "spoilage_risk_flag",
        F.expr(f"IF(unscoreable_reason IS NULL, {exceeds_threshold}, NULL)"),
    )


def with_risk_tier(fact: DataFrame, severe_minutes: int = 120) -> DataFrame:
    """Add `risk_tier`: 'high' or 'severe' if at risk, 'none' or 'low' if not, and 'unscoreable' if the flag is null."""
    tier_expr = f"""CASE spoilage_risk_flag
        WHEN true THEN IF(minutes_out_of_range > {severe_minutes}, 'severe', 'high')
        WHEN false THEN IF(minutes_out_of_range > 0, 'low', 'none')
        ELSE 'unscoreable'
    END"""
    return fact.withColumn("risk_tier", F.expr(tier_expr))


def with_leg_emissions(legs: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add `estimated_emissions_kg`: the planned distance multiplied by the carrier's emission factor."""
    emission_factors = carriers.selectExpr(
        "carrier_id", "emissions_factor_kg_co2_per_km AS kg_per_km"
    )
    return legs.join(emission_factors, "carrier_id", "left").withColumn(
        "estimated_emissions_kg", F.expr("planned_distance_km * kg_per_km")
    )


def shipment_conditions(
    context: DataFrame,
    excursions: DataFrame,
    carriers: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The fact table: one scored row per leg of `context`, with or without readings."""
    return score_legs(with_leg_emissions(context, carriers), excursions, rules)


def score_legs(
    legs: DataFrame, excursions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build fact rows from legs that already have context and emissions columns."""
    return spoilage_risk(
        with_drift_coverage(legs.join(excursions, "leg_id", "left")), rules
    ).selectExpr(*FACT_COLUMNS)


def _with_shipment(legs: DataFrame, shipments: DataFrame) -> DataFrame:
    shipment_attributes = shipments.selectExpr(
        "shipment_id",
        "carrier_id",
        "ship_date",
        "isnotnull(product_id) AS names_product",
        "isnull(product_id) OR isnull(route_id) AS has_missing_metadata",
        f"nvl(product_id, '{UNKNOWN}') AS product_id",
        f"nvl(route_id, '{UNKNOWN}') AS route_id",
    )
    return legs.join(shipment_attributes, "shipment_id")


def _unscoreable_reason(rules: Rules) -> Column:
    reason = F.when(F.isnull("total_readings"), "no_readings").when(
        F.expr("clean_readings = 0"), "all_drifted"
    )
    if rules.unknown_range_unscoreable:
        # A clean reading has a non-null deviation if and only if its safe range is known.
        return reason.when(F.isnull("max_temp_deviation_c"), "unknown_range")
    return reason
