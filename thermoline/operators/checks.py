"""Data quality checks. Each function returns its violations, so an empty result means the check passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.temperature import fahrenheit_to_celsius
from thermoline.functions.times import elapsed
from thermoline.operators.cleaning import with_previous_reading_ts
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.schemas import UNKNOWN

CONVERSION_TOLERANCE_C = 0.01
MAX_NULL_RATE = 0.05


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicated non-null values, with their counts as `n_rows`."""
    return _value_counts(df.dropna(subset=column), column).filter("n_rows > 1")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null."""
    return df.filter(f"{column} IS NULL")


def check_null_rate(
    df: DataFrame, columns: Sequence[str], per: str, max_rate: float = MAX_NULL_RATE
) -> DataFrame:
    """Group by `per` and return each group and nullable column whose null rate exceeds `max_rate`."""
    null_flags = ", ".join(f"'{column}', {column} IS NULL" for column in columns)
    return (
        df.selectExpr(
            per, f"stack({len(columns)}, {null_flags}) AS (column_name, is_null)"
        )
        .groupBy(per, "column_name")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(is_null) / count(*) AS null_rate"),
        )
        .filter(f"null_rate > {max_rate}D")
    )


def check_accepted_values(
    df: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Return non-null values that are not in `allowed`, with their counts as `n_rows`."""
    return _value_counts(df.filter(~F.col(column).isin(*allowed)), column)


def check_relationship(
    child: DataFrame, foreign_key: str, parent: DataFrame, primary_key: str
) -> DataFrame:
    """Return child rows whose non-null foreign key has no match in the parent."""
    parent_keys = parent.selectExpr(f"{primary_key} AS _parent_key")
    return child.filter(f"{foreign_key} IS NOT NULL").join(
        parent_keys, F.expr(f"{foreign_key} = _parent_key"), "left_anti"
    )


def check_reading_spacing(
    timelines: OrderedGroups, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return readings within `duplicate_gap_seconds` of the previous reading for the same leg and device."""
    return (
        with_previous_reading_ts(timelines, rules)
        .rows()
        .filter(
            elapsed("1 SECOND", "prev_reading_ts", "reading_ts")
            <= rules.duplicate_gap_seconds
        )
        .select("leg_id", "device_id", "reading_ts", "prev_reading_ts")
    )


def check_unit_conversion(
    normalized: DataFrame, tolerance: float = CONVERSION_TOLERANCE_C
) -> DataFrame:
    """Return Fahrenheit readings whose conversion error exceeds `tolerance`, and Celsius readings that changed."""
    error = F.abs(
        F.expr("temperature_value_c") - fahrenheit_to_celsius("temperature_value")
    )
    return normalized.filter(
        F.when(F.expr("temperature_unit = 'F'"), error > tolerance).when(
            F.expr("temperature_unit = 'C'"),
            F.expr("temperature_value <> temperature_value_c"),
        )
    )


def check_row_parity(source: DataFrame, sequenced: DataFrame) -> DataFrame:
    """Return one row with both row counts if they differ."""
    return (
        source.selectExpr("true AS is_source")
        .union(sequenced.selectExpr("false AS is_source"))
        .selectExpr(
            "count_if(is_source) AS source_count",
            "count_if(NOT is_source) AS sequenced_count",
        )
        .filter("source_count <> sequenced_count")
    )


def check_unscoreable_legs(fact: DataFrame, flagged_readings: DataFrame) -> DataFrame:
    """Return legs with a non-null `spoilage_risk_flag` whose readings all come from drift-flagged devices."""
    untrusted_legs = (
        flagged_readings.groupBy("leg_id")
        .agg(F.expr("every(is_drift_flagged) AS is_untrusted"))
        .filter("is_untrusted")
    )
    return (
        fact.select("leg_id", "spoilage_risk_flag")
        .dropna()
        .join(untrusted_legs, "leg_id", "left_semi")
    )


def check_metadata_resolution(fact: DataFrame) -> DataFrame:
    """Return legs with a null dimension key, or whose `has_missing_metadata` flag is inconsistent with their keys."""
    dimension_keys = ("product_id", "route_id", "carrier_id")
    has_all_keys = " AND ".join(f"isnotnull({key})" for key in dimension_keys)
    is_flag_consistent = (
        f"has_missing_metadata = ('{UNKNOWN}' IN (product_id, route_id))"
    )
    return fact.filter(f"NOT ({has_all_keys} AND {is_flag_consistent})").select(
        "leg_id", *dimension_keys, "has_missing_metadata"
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.expr("count(*) AS n_rows"))
