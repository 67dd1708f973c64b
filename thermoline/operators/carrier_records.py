"""Conform carrier temperature records to the readings schema and reconcile them with the primary sensors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.exact import MILLION, abs_mean_at_least, to_millionths
from thermoline.functions.temperature import convert_to_celsius
from thermoline.functions.text import trimmed_lower, trimmed_upper
from thermoline.functions.times import from_epoch_millis
from thermoline.operators.cleaning import (
    drop_duplicates,
    build_leg_timelines,
    normalize_units,
)
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.relational import join_aggregate
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.sources.scratch import materialize

PAIRING_MINUTES = 15

# The rejection reason for a conformed reading, or 'accepted' if it is valid.
READING_STATUS = """CASE
    WHEN leg_id IS NULL THEN 'no_leg'
    WHEN reading_ts IS NULL THEN 'no_time'
    WHEN temperature_value_c IS NULL THEN 'no_temperature'
    ELSE 'accepted'
END"""


def with_consigned_leg(
    df: DataFrame, legs: DataFrame, output_column: str = "leg_id"
) -> DataFrame:
    """Add the leg id matching `consignment_ref` and `stage_no` as `output_column`, using the lowest if several match."""
    leg_lookup = legs.groupBy(
        F.expr("shipment_id AS consignment_ref"), F.expr("leg_sequence AS stage_no")
    ).agg(F.expr(f"min(leg_id) AS {output_column}"))
    normalized = df.withColumn("consignment_ref", trimmed_upper("consignment_ref"))
    return join_aggregate(normalized, leg_lookup, ["consignment_ref", "stage_no"])


def conform_carrier_readings(messages: DataFrame, legs: DataFrame) -> DataFrame:
    """Deduplicate carrier messages, map them to the readings schema and add a validation `status`."""
    return (
        with_consigned_leg(messages.distinct(), legs)
        .withColumn("temp_scale", trimmed_lower("temp_scale"))
        .withColumns(
            {
                "reading_ts": from_epoch_millis("measured_epoch_ms"),
                "temperature_value_c": convert_to_celsius(
                    "temp_tenths / 10", "temp_scale"
                ),
            }
        )
        .selectExpr(
            "message_id",
            "leg_id",
            "logger_serial AS device_id",
            "reading_ts",
            "received_at AS ingested_at",
            "temperature_value_c",
            f"{READING_STATUS} AS status",
        )
    )


def reconcile_carrier_readings(
    carrier_readings: DataFrame,
    sensor_readings: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize the temperature differences between the primary sensors and the carrier's records for each leg.

    This is an as-of join: each record is matched to the latest cleaned reading at or up to 15 minutes before it. Both
    sources are sorted into one timeline and the latest reading is forward-filled, so no candidate pairs are generated.
    """
    accepted_records = materialize(
        carrier_readings.filter("status = 'accepted'").select(
            "leg_id", "reading_ts", "temperature_value_c"
        )
    )
    matched_timelines = build_leg_timelines(
        sensor_readings.filter("leg_id IS NOT NULL")
    ).join(accepted_records.select("leg_id").distinct())
    combined = materialize(
        normalize_units(drop_duplicates(matched_timelines, rules).rows())
        .dropna(subset=["reading_ts", "temperature_value"])
        .selectExpr(*accepted_records.columns, "reading_id", "false AS is_record")
        .unionByName(
            accepted_records.selectExpr("*", "true AS is_record"),
            allowMissingColumns=True,
        )
    )
    is_recent = f"reading_ts - latest.reading_ts <= INTERVAL {PAIRING_MINUTES} MINUTES"
    return (
        OrderedGroups.of(combined, "leg_id", ["reading_ts", "is_record"])
        .with_running(
            latest=(
                "max",
                "IF(is_record, NULL, struct(reading_ts, reading_id, temperature_value_c))",
            )
        )
        .rows()
        .filter("is_record")
        .withColumn(
            "gap",
            to_millionths(
                f"IF({is_recent}, latest.temperature_value_c - temperature_value_c, NULL)"
            ),
        )
        .groupBy("leg_id")
        .agg(
            F.expr("count(*) AS carrier_rows"),
            F.expr("count(gap) AS paired_rows"),
            F.expr(f"avg(gap) / {MILLION} AS mean_difference_c"),
            F.expr(f"max(abs(gap)) / {MILLION} AS max_abs_difference_c"),
            abs_mean_at_least("sum(gap)", "count(gap)", rules.drift_limit_c).alias(
                "disagrees"
            ),
        )
    )
