"""Streaming queries that process all available files. Reusing a `destination` resumes from the previous run."""

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators.drift import DRIFT_STATUS_COLUMNS
from thermoline.plans.incremental import DEVICE_DRIFT
from thermoline.plans.models import FACT
from thermoline.streaming import jobs, readings, shipments


def stream_ingest_readings(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Ingest each reading exactly once, adding its temperature in Celsius."""
    return (
        jobs.ingest_readings(spark, source)
        .catch_up(destination)
        .read(readings.LANDED_READINGS)
    )


def stream_dedup_readings(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return the timestamped readings with near-duplicates removed."""
    return (
        jobs.dedup_readings(spark, source)
        .catch_up(destination)
        .read(readings.DEDUP_READINGS)
    )


def stream_device_drift(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return the current drift status of each device."""
    return (
        jobs.device_drift(spark, source)
        .catch_up(destination)
        .read(DEVICE_DRIFT)
        .select(*DRIFT_STATUS_COLUMNS)
    )


def stream_shipment_conditions(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Update and return the fact table."""
    return jobs.shipment_conditions(spark, source).catch_up(destination).read(FACT)


def stream_spoilage_alerts(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return one alert per at-risk leg, with the reading that triggered it."""
    return (
        jobs.spoilage_alerts(spark, source)
        .catch_up(destination)
        .read(readings.SPOILAGE_ALERTS)
    )


def stream_hourly_conditions(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Aggregate temperatures by product and hour."""
    return (
        jobs.hourly_conditions(spark, source)
        .catch_up(destination)
        .read(readings.HOURLY_CONDITIONS)
    )


def stream_signal_sessions(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Sessionize each device's readings into periods of continuous signal."""
    return (
        jobs.signal_sessions(spark, source)
        .catch_up(destination)
        .read(readings.SIGNAL_SESSIONS)
    )


def stream_shipment_status(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return the current status of each shipment."""
    store = jobs.shipment_status(spark, source).catch_up(destination)
    return store.read(shipments.SHIPMENT_STATUS).drop("status_event_id")


def stream_delivery_conditions(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Join each delivery scan to the readings from the preceding hour."""
    return (
        jobs.delivery_conditions(spark, source)
        .catch_up(destination)
        .read(shipments.DELIVERY_CONDITIONS)
    )
