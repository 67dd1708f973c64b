"""Data quality queries: violations by check type, the summary report and row quarantine."""

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators import checks
from thermoline.operators.check_suite import Check, list_violations
from thermoline.operators.relational import union_all
from thermoline.plans.build import rebuild
from thermoline.plans.models import FACT, ROW_COUNT_SOURCES, Models
from thermoline.plans.quality import MODEL_CHECKS, RAW_CHECKS
from thermoline.plans.quarantine import quarantine
from thermoline.schemas import get_key_column
from thermoline.sources.raw import Sources
from thermoline.sources.scratch import materialize, scratch_path
from thermoline.sources.store import TableStore


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Build the models without publishing them, and count the failures of all 69 checks."""
    return rebuild(
        TableStore(spark, scratch_path(spark, "checked")),
        Sources(spark, source).verified(),
    )


def list_model_violations(spark: SparkSession, source: str) -> DataFrame:
    """List the rows and keys that fail any of the 31 column checks on the silver and gold models."""
    models = Models(Sources(spark, source).verified())
    with models.cleaning_once():
        gold = models.layer("gold") | {FACT: materialize(models.shipment_conditions)}
        tables = models.layer("bronze") | models.layer("silver") | gold
        return materialize(list_violations(MODEL_CHECKS, tables, ROW_COUNT_SOURCES))


def quarantine_raw_rows(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Quarantine and list the raw rows that would fail a build, along with their dependent rows."""
    return quarantine(
        spark,
        Sources(spark, source).verified(),
        destination or scratch_path(spark, "quarantine"),
    )


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys in the raw tables."""
    raw = Sources(spark, source)
    return union_all(
        checks.check_unique(raw[check.table], check.column).selectExpr(
            *_labels(check), f"{check.column} AS key_value", "n_rows"
        )
        for check in _raw_checks("unique")
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Find raw rows with a null in a required column."""
    raw = Sources(spark, source)
    return union_all(
        checks.check_not_null(raw[check.table], check.column).selectExpr(
            *_labels(check), f"{get_key_column(check.table)} AS row_id"
        )
        for check in _raw_checks("not_null")
    )


def check_null_rate(spark: SparkSession, source: str) -> DataFrame:
    """Find weeks in which the null rate of either `product_id` or `route_id` in shipments exceeds 5 percent."""
    shipments = Sources(spark, source)["shipments"].selectExpr(
        "*", "trunc(ship_date, 'week') AS ship_week"
    )
    return checks.check_null_rate(
        shipments, ["product_id", "route_id"], per="ship_week"
    )


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Find fuel types, transport modes, units and event types that are not among the accepted values."""
    raw = Sources(spark, source)
    return union_all(
        checks.check_accepted_values(
            raw[check.table], check.column, check.allowed
        ).selectExpr(*_labels(check), f"{check.column} AS stray_value", "n_rows")
        for check in _raw_checks("accepted_values")
    )


def check_relationship(spark: SparkSession, source: str) -> DataFrame:
    """Find raw rows whose foreign key has no match in the parent table."""
    raw = Sources(spark, source)
    return union_all(
        checks.check_relationship(
            raw[check.table],
            check.column,
            raw[check.parent],
            get_key_column(check.parent),
        ).selectExpr(
            *_labels(check),
            f"'{check.parent}' AS parent_table",
            f"{get_key_column(check.table)} AS row_id",
            f"{check.column} AS missing_key",
        )
        for check in _raw_checks("relationship")
    )


def check_reading_spacing(spark: SparkSession, source: str) -> DataFrame:
    """Find near-duplicate readings before deduplication (stage 'raw') and after it (stage 'deduped')."""
    models = Models.at(spark, source)
    stages = {"raw": models.timelines, "deduped": models.deduped}
    return union_all(
        checks.check_reading_spacing(timelines).selectExpr(f"'{stage}' AS stage", "*")
        for stage, timelines in stages.items()
    )


def _raw_checks(check_name: str) -> list[Check]:
    return [check for check in RAW_CHECKS if check.name == check_name]


def _labels(check: Check) -> list[str]:
    return [f"'{check.table}' AS table_name", f"'{check.column}' AS column_name"]
