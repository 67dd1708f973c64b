"""Silver layer queries: cleaned readings, device drift status and sequenced events."""

from pyspark.sql import DataFrame, SparkSession

from thermoline.plans.models import Models


def dedup_readings(spark: SparkSession, source: str) -> DataFrame:
    """Drop readings that duplicate the previous reading for the same device and leg."""
    return Models.at(spark, source).dedup_readings


def normalize_units(spark: SparkSession, source: str) -> DataFrame:
    """Return the deduplicated readings with a Celsius column alongside the original value."""
    return Models.at(spark, source).normalize_units


def midpoint_offsets(spark: SparkSession, source: str) -> DataFrame:
    """Return each cleaned reading's offset from the midpoint of its product's safe range."""
    return Models.at(spark, source).midpoint_offsets


def device_drift(spark: SparkSession, source: str) -> DataFrame:
    """Return each device's mean offset and whether it is large and persistent enough to indicate miscalibration."""
    return Models.at(spark, source).device_drift


def flag_readings(spark: SparkSession, source: str) -> DataFrame:
    """Return the cleaned readings with their device's drift flag."""
    return Models.at(spark, source).flag_readings


def sequence_events(spark: SparkSession, source: str) -> DataFrame:
    """Return the events with a sequence number per shipment, ordered by event time."""
    return Models.at(spark, source).sequence_events
