"""Approximate aggregations using sketches. Each task shuffles one small sketch per group, regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.times import elapsed, explode_periods
from thermoline.operators.reports import filter_scored_legs

# An approximate quantile is an actual input value, with a relative rank error of at most about 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# Distinct counts are exact up to 2**14 values and have a standard error of 0.8 percent above that.
_DISTINCT_LOG2_ENTRIES = 14


def approx_excursions_by_product(fact_df: DataFrame) -> DataFrame:
    """Estimate the median and p90 of minutes out of range per product, along with the exact count and maximum."""
    legs = filter_scored_legs(fact_df)
    stats = _approx_quantiles(
        legs,
        ["product_id"],
        "minutes_out_of_range",
        median_minutes=0.5,
        p90_minutes=0.9,
    )
    return stats.withColumnsRenamed({"n_rows": "legs", "largest": "max_minutes"})


def approx_temperature_quantiles(flagged_df: DataFrame) -> DataFrame:
    """Estimate Celsius temperature quantiles per product and carrier, excluding drift-flagged readings."""
    valid_df = flagged_df.filter(
        "NOT is_drift_flagged AND temperature_value_c IS NOT NULL"
    )
    stats = _approx_quantiles(
        valid_df,
        ["product_id", "carrier_id"],
        "temperature_value_c",
        p01_c=0.01,
        p50_c=0.5,
        p99_c=0.99,
    )
    return stats.withColumnRenamed("n_rows", "readings").drop("largest")


def approx_ingest_lag(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate ingestion lag quantiles in seconds for readings and events, per feed and ingest date."""
    lags = (
        readings.selectExpr(
            "'sensor_readings' AS feed", "reading_ts AS happened_at", "ingested_at"
        )
        .union(events.selectExpr("'shipment_events'", "event_ts", "ingested_at"))
        .dropna()
        .withColumn("ingest_date", F.to_date("ingested_at"))
        .withColumn("lag", elapsed("1 SECOND", "happened_at", "ingested_at"))
    )
    stats = _approx_quantiles(
        lags,
        ["feed", "ingest_date"],
        "lag",
        p50_seconds=0.5,
        p95_seconds=0.95,
        p99_seconds=0.99,
    )
    return stats.withColumnRenamed("largest", "max_lag_seconds")


def approx_active_devices(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct devices and legs per day, week and month.

    Weekly and monthly estimates union the daily theta sketches. Theta sketches retain the smallest hashes, so an
    estimate depends only on the set of ids, not on their order or on duplicates.
    """

    def build_sketch_sql(column: str) -> str:
        # Sketches ignore empty strings, so hash first to count the empty string as an id.
        return f"theta_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_DISTINCT_LOG2_ENTRIES})"

    def build_estimate_sql(column: str) -> str:
        return f"theta_sketch_estimate(theta_union_agg({column}, {_DISTINCT_LOG2_ENTRIES}))"

    return (
        readings.filter("reading_ts IS NOT NULL")
        .groupBy(F.expr("to_date(reading_ts) AS day"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr(f"{build_sketch_sql('device_id')} AS devices"),
            F.expr(f"{build_sketch_sql('leg_id')} AS legs"),
        )
        .select(explode_periods("day"), "readings", "devices", "legs")
        .groupBy("grain", "period_start")
        .agg(
            F.expr("sum(readings) AS readings"),
            F.expr(f"{build_estimate_sql('devices')} AS active_devices"),
            F.expr(f"{build_estimate_sql('legs')} AS active_legs"),
        )
    )


def _approx_quantiles(
    df: DataFrame, keys: list[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Return `n_rows`, each quantile and `largest` per group. Quantiles share one sketch to keep them monotonic."""
    return (
        df.groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.percentile_approx(
                value_col, list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
            F.expr(f"max({value_col}) AS largest"),
        )
        .selectExpr(
            *keys,
            "n_rows",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
            "largest",
        )
    )
