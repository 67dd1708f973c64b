"""Deduplicate sensor readings and normalize temperatures to Celsius."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.temperature import fahrenheit_to_celsius
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.rules import DEFAULT_RULES, Rules


def build_leg_timelines(
    readings: DataFrame, sized_by: DataFrame | None = None
) -> OrderedGroups:
    """Partition readings by leg and sort by time. All steps from cleaning to leg aggregation reuse this shuffle."""
    return OrderedGroups.of(readings, "leg_id", ["reading_ts", "reading_id"], sized_by)


def dedup_interval_sql(rules: Rules) -> str:
    """Return the minimum gap between two non-duplicate readings as a SQL interval."""
    return f"INTERVAL {rules.duplicate_gap_seconds + 1} SECONDS"


def with_previous_reading_ts(
    timelines: OrderedGroups, rules: Rules = DEFAULT_RULES
) -> OrderedGroups:
    """Add `prev_reading_ts` for the same device and leg. It may be null for gaps beyond `dedup_interval_sql`."""
    return timelines.with_previous(
        "reading_ts",
        "prev_reading_ts",
        within=["device_id"],
        reach=dedup_interval_sql(rules),
    )


def mark_duplicates(
    timelines: OrderedGroups, rules: Rules = DEFAULT_RULES
) -> OrderedGroups:
    """Add `is_duplicate`, true if the gap to the previous reading is at most `duplicate_gap_seconds` whole seconds.

    The previous reading may itself be a duplicate, so only the first reading in a burst is left unflagged. Readings
    with a null timestamp are never duplicates.
    """
    is_duplicate = F.expr(
        f"(reading_ts - prev_reading_ts < {dedup_interval_sql(rules)}) IS TRUE"
    )
    return (
        with_previous_reading_ts(timelines, rules)
        .with_columns(is_duplicate=is_duplicate)
        .drop("prev_reading_ts")
    )


def drop_duplicates(
    timelines: OrderedGroups, rules: Rules = DEFAULT_RULES
) -> OrderedGroups:
    """Remove the readings flagged by `mark_duplicates` from the timelines."""
    return (
        mark_duplicates(timelines, rules)
        .filter("NOT is_duplicate")
        .drop("is_duplicate")
    )


def dedup_readings(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate readings taken in quick succession by the same device on the same leg."""
    return drop_duplicates(build_leg_timelines(readings), rules).rows()


def normalize_units(readings: DataFrame) -> DataFrame:
    """Add `temperature_value_c`. Only the exact unit 'F' is converted; data quality checks catch invalid units."""
    converted = F.when(
        F.expr("temperature_unit = 'F'"), fahrenheit_to_celsius("temperature_value")
    )
    return readings.withColumn(
        "temperature_value_c", F.coalesce(converted, "temperature_value")
    )
