"""Device health queries for the temperature logger fleet."""

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators import calibration, device_health
from thermoline.plans.models import Models
from thermoline.sources.raw import Sources


def drift_verdict_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each device's daily drift status, showing when it changed."""
    return device_health.drift_verdict_history(
        Models.at(spark, source).midpoint_offsets
    )


def sensor_failure_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each device's offset trend, with a warning if projected to reach the drift threshold within 30 days."""
    return device_health.sensor_failure_trend(Models.at(spark, source).midpoint_offsets)


def device_double_booking(spark: SparkSession, source: str) -> DataFrame:
    """For each leg, count the concurrent legs that use the same device id."""
    return device_health.device_double_booking(Sources(spark, source)["shipment_legs"])


def robust_device_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compute drift status after clipping outliers, so excursions and error values do not cause false positives."""
    return calibration.robust_device_drift(Models.at(spark, source).midpoint_offsets)


def device_bias_cross_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each device's bias, separating it from actual deviations in cargo temperature."""
    return calibration.cross_calibrate(Models.at(spark, source).measured.rows())
