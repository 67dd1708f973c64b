"""Gold layer queries: the dimensions, the fact table and its intermediate models."""

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators import cleaning, drift, excursions, scoring
from thermoline.plans.models import FACT, FACT_SOURCES, Models
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.sources.raw import Sources
from thermoline.sources.scratch import scratch_path
from thermoline.sources.store import TableStore

_THRESHOLD = DEFAULT_RULES.risk_threshold_minutes


def shipment_conditions(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    threshold_minutes: int = _THRESHOLD,
) -> DataFrame:
    """Score every leg for time out of range, spoilage risk and emissions, then overwrite and return the fact table."""
    raw = Sources(spark, source).verified(FACT_SOURCES)
    store = TableStore(spark, destination or scratch_path(spark, "gold"))
    store.replace(
        FACT,
        Models(
            raw, Rules(risk_threshold_minutes=threshold_minutes)
        ).shipment_conditions,
    )
    store.publish()
    return store.read(FACT)


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    """Return the product dimension, including an unknown member for shipments without a product."""
    return Models.at(spark, source).dim_product


def dim_route(spark: SparkSession, source: str) -> DataFrame:
    """Return the route dimension, including an unknown member for shipments without a route."""
    return Models.at(spark, source).dim_route


def dim_carrier(spark: SparkSession, source: str) -> DataFrame:
    """Return the carrier dimension, including emission factors."""
    return Models.at(spark, source).dim_carrier


def dim_date(spark: SparkSession, source: str) -> DataFrame:
    """Return the date dimension covering the date range of the shipments."""
    return Models.at(spark, source).dim_date


def leg_context(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each leg with its shipment's date, product, route and carrier."""
    return Models.at(spark, source).leg_context


def reading_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the interval, in minutes, covered by each cleaned reading."""
    base_cols = [
        "reading_id",
        "leg_id",
        "device_id",
        "reading_ts",
        "temperature_value_c",
    ]
    flagged = drift.compute_and_flag_drift(
        Models.at(spark, source).intervals.rows(), [*base_cols, scoring.INTERVAL]
    )
    return flagged.select(*base_cols, "is_drift_flagged", scoring.INTERVAL)


def range_deviation(spark: SparkSession, source: str) -> DataFrame:
    """Compute each cleaned reading's deviation from its product's safe range."""
    base_cols = ["reading_id", "leg_id", "product_id", "temperature_value_c"]
    deviation_cols = ["safe_temp_min_c", "safe_temp_max_c", "deviation_c"]
    flagged = drift.compute_and_flag_drift(
        Models.at(spark, source).measured.rows(), base_cols + deviation_cols
    )
    return flagged.select(*base_cols, "is_drift_flagged", *deviation_cols)


def leg_excursions(spark: SparkSession, source: str) -> DataFrame:
    """Return reading counts, minutes out of range and maximum deviation for each leg with readings."""
    return Models.at(spark, source).leg_excursions


def drift_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each leg has readings from drift-flagged devices, and the fraction affected."""
    fact = Models.at(spark, source).shipment_conditions
    return fact.select(
        "leg_id", "has_drift_affected_readings", "pct_readings_drift_flagged"
    )


def leg_emissions(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the emissions of each leg."""
    models = Models.at(spark, source)
    legs = scoring.with_leg_emissions(models.leg_context, models.raw["carriers"])
    return legs.select(
        "leg_id", "carrier_id", "planned_distance_km", "estimated_emissions_kg"
    )


def spoilage_risk(
    spark: SparkSession, source: str, threshold_minutes: int = _THRESHOLD
) -> DataFrame:
    """Return each leg's risk flag or the reason it is unscoreable, never treating an unknown safe range as safe."""
    models = Models.at(
        spark,
        source,
        Rules(risk_threshold_minutes=threshold_minutes, unknown_range_unscoreable=True),
    )
    legs = scoring.spoilage_risk(
        models.leg_context.join(models.leg_excursions, "leg_id", "left"), models.rules
    )
    return legs.select(
        "leg_id",
        "product_id",
        "minutes_out_of_range",
        "spoilage_risk_flag",
        "unscoreable_reason",
    )


def risk_tiers(spark: SparkSession, source: str) -> DataFrame:
    """Assign each leg a risk tier from 'none' to 'severe'. Legs without a known safe range are 'unscoreable'."""
    fact = Models.at(
        spark, source, Rules(unknown_range_unscoreable=True)
    ).shipment_conditions
    return scoring.with_risk_tier(fact).select(
        "leg_id", "shipment_id", "minutes_out_of_range", "risk_tier"
    )


def excursion_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Split each leg's time out of range into episodes, with start time, duration and peak."""
    models = Models.at(spark, source)
    return excursions.excursion_episodes(
        excursions.filter_excursion_readings(
            models.placed_intervals, models.device_drift
        )
    )


def reading_disposition(spark: SparkSession, source: str) -> DataFrame:
    """Label every raw reading with why it was dropped or how it was used in scoring."""
    models = Models.at(spark, source)
    marked_timelines = cleaning.mark_duplicates(models.timelines)
    return excursions.reading_disposition(
        marked_timelines, models.raw["shipment_legs"], models.leg_ranges
    )
