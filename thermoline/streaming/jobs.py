"""Streaming job definitions for the tables under `source`. Non-streaming inputs are read as static DataFrames."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from thermoline.plans.incremental import Scores
from thermoline.plans.models import Models
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.sources.raw import Sources
from thermoline.sources.scratch import materialize
from thermoline.streaming import readings, shipments
from thermoline.streaming.runner import StreamJob, read_stream


def ingest_readings(spark: SparkSession, source: str) -> StreamJob:
    """Build the job that ingests each reading exactly once."""
    return StreamJob(_read_readings_stream(spark, source), readings.land_readings)


def dedup_readings(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Build the job that deduplicates readings."""
    return StreamJob(
        _read_readings_stream(spark, source),
        partial(readings.keep_deduplicated, rules=rules),
    )


def device_drift(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Build the job that maintains each device's drift status."""
    step = partial(
        readings.track_scores,
        scores=Scores(Sources(spark, source), rules, with_fact=False),
    )
    return StreamJob(_read_readings_stream(spark, source), step)


def shipment_conditions(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Build the job that maintains each device's drift status and the fact table."""
    step = partial(readings.track_scores, scores=Scores(Sources(spark, source), rules))
    return StreamJob(_read_readings_stream(spark, source), step)


def spoilage_alerts(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Build the job that maintains spoilage alerts, using a snapshot of drift status taken when the job is built."""
    models = Models.at(spark, source, rules)
    step = partial(
        readings.raise_spoilage_alerts,
        raw=models.raw,
        drift=materialize(models.device_drift),
        rules=rules,
    )
    return StreamJob(_read_readings_stream(spark, source), step)


def hourly_conditions(spark: SparkSession, source: str) -> StreamJob:
    """Build the job that aggregates temperatures by product and hour."""
    return StreamJob(
        _read_readings_stream(spark, source),
        partial(readings.track_hourly_conditions, raw=Sources(spark, source)),
    )


def signal_sessions(spark: SparkSession, source: str) -> StreamJob:
    """Build the job that groups each device's readings into sessions of continuous signal."""
    return StreamJob(
        _read_readings_stream(spark, source), readings.track_signal_sessions
    )


def shipment_status(spark: SparkSession, source: str) -> StreamJob:
    """Build the job that maintains each shipment's status."""
    return StreamJob(
        read_stream(spark, source, "shipment_events"), shipments.track_shipment_status
    )


def delivery_conditions(spark: SparkSession, source: str) -> StreamJob:
    """Build the job that tracks temperatures in the hour before each delivery."""
    combined_stream = shipments.union_streams(
        read_stream(spark, source, "shipment_events"),
        _read_readings_stream(spark, source),
    )
    return StreamJob(combined_stream, shipments.track_delivery_conditions)


JOBS = {
    job.__name__: job
    for job in (
        ingest_readings,
        dedup_readings,
        device_drift,
        shipment_conditions,
        spoilage_alerts,
        hourly_conditions,
        signal_sessions,
        shipment_status,
        delivery_conditions,
    )
}


def _read_readings_stream(spark: SparkSession, source: str) -> DataFrame:
    return read_stream(spark, source, "sensor_readings")
