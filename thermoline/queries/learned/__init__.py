"""Machine learning queries. Predictors train on shipments before `cutoff` and score those on or after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thermoline.learning import break_detector, device_clusters, planning
from thermoline.operators.reports import shipment_risk_summary
from thermoline.plans.models import Models

TRAINING_CUTOFF = date(2024, 4, 1)


def learn_break_detector(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each leg's probability of a cold chain break, as an alternative to the fixed minutes threshold."""
    models = Models.at(spark, source)
    return break_detector.learn_break_detector(
        models.leg_context, models.measured, cutoff
    )


def learn_dispatch_risk(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each shipment's probability of being flagged at risk from its product, route, carrier and date."""
    models = Models.at(spark, source)
    summary = shipment_risk_summary(models.shipment_conditions)
    raw = models.raw
    return planning.learn_dispatch_risk(
        summary, raw["products"], raw["routes"], raw["carriers"], cutoff
    )


def learn_leg_duration(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each leg's duration in minutes from its distance, route and carrier."""
    models = Models.at(spark, source)
    return planning.learn_leg_duration(
        models.leg_context, models.raw["routes"], models.raw["carriers"], cutoff
    )


def cluster_device_behaviour(spark: SparkSession, source: str) -> DataFrame:
    """Group devices into four clusters by bias and noise."""
    return device_clusters.cluster_device_behaviour(
        Models.at(spark, source).midpoint_offsets
    )
