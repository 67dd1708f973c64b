"""Queries for data profiling and risk flag validation."""

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators import (
    cleaning,
    drift,
    estimates,
    events,
    leg_chains,
    profiling,
    scoring,
    validation,
)
from thermoline.plans.models import Models
from thermoline.sources.raw import Sources


def profile_volumes(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each raw table."""
    return profiling.profile_volumes(Sources(spark, source)).drop("n_columns")


def profile_missing_refs(spark: SparkSession, source: str) -> DataFrame:
    """Count shipments with a missing product or route."""
    return profiling.profile_missing_refs(Sources(spark, source)["shipments"])


def profile_dropouts(spark: SparkSession, source: str) -> DataFrame:
    """Report the missing readings and longest signal gap for each leg."""
    models = Models.at(spark, source)
    return profiling.profile_dropouts(models.deduped, models.raw["shipment_legs"])


def profile_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Count near-duplicate readings (sent within the duplicate gap) per device."""
    return profiling.profile_duplicates(
        cleaning.mark_duplicates(Models.at(spark, source).timelines).rows()
    )


def profile_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report the share of devices and readings flagged for calibration drift."""
    models = Models.at(spark, source)
    readings = scoring.compute_reading_metrics(
        models.deduped, models.leg_ranges, "left"
    ).rows()
    return profiling.profile_drift(
        drift.detect_device_drift(drift.aggregate_offsets_per_leg(readings))
    )


def profile_out_of_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Report delivery events whose ingestion time precedes their event time."""
    return profiling.profile_out_of_sequence(Sources(spark, source)["shipment_events"])


def event_lifecycle_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check that each shipment's event lifecycle is complete and compute its transit time."""
    raw = Sources(spark, source)
    return events.event_lifecycle_audit(
        raw["shipments"], raw["shipment_legs"], raw["shipment_events"]
    )


def readings_after_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Report in-transit readings ingested after the delivery scan, per delivered shipment."""
    models = Models.at(spark, source)
    return events.readings_after_delivery(
        models.raw["shipment_events"], models.raw["shipment_legs"], models.deduped
    )


def approx_ingest_lag(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate daily quantiles of ingestion lag for readings and shipment events."""
    raw = Sources(spark, source)
    return estimates.approx_ingest_lag(raw["sensor_readings"], raw["shipment_events"])


def approx_active_devices(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate distinct counts of active devices and legs per day, week and month."""
    return estimates.approx_active_devices(Sources(spark, source)["sensor_readings"])


def risk_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count the legs that are at risk, not at risk and unscoreable."""
    return validation.risk_distribution(Models.at(spark, source).shipment_conditions)


def risk_vs_ground_truth(spark: SparkSession, source: str) -> DataFrame:
    """Compare risk flags with the known cold chain breaks."""
    return validation.risk_vs_ground_truth(Models.at(spark, source).shipment_conditions)


def risk_threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compare false negatives and false positives across thresholds for minutes out of range."""
    return validation.risk_threshold_sweep(Models.at(spark, source).shipment_conditions)


def drift_limit_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compare unscoreable legs and false positives across drift limits."""
    models = Models.at(spark, source)
    return validation.drift_limit_sweep(models.device_leg_totals, models.leg_context)


def audit_leg_chains(spark: SparkSession, source: str) -> DataFrame:
    """Check that each shipment's legs are contiguous, and measure the time gaps and overlaps between them."""
    raw = Sources(spark, source)
    return leg_chains.audit_leg_chains(
        raw["shipments"], raw["shipment_legs"], raw["routes"]
    )


def missed_breaks(spark: SparkSession, source: str) -> DataFrame:
    """List the known cold chain breaks that the risk flag misses, with the reason for each."""
    models = Models.at(spark, source)
    return validation.missed_breaks(models.leg_context, models.leg_excursions)


def reconcile_star(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile star schema row counts with the counts expected from the raw tables."""
    models = Models.at(spark, source)
    return validation.reconcile_star(models.raw, models.layer("gold"))
