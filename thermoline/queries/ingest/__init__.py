"""Ingestion and export queries: staging tables, CSV export, landing batches and carrier records."""

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators import carrier_records
from thermoline.operators.relational import union_all
from thermoline.plans import landing
from thermoline.plans.models import Models
from thermoline.schemas import SCHEMAS
from thermoline.sources import csv_files
from thermoline.sources.changing_feeds import normalize_feed_lines
from thermoline.sources.landing import LANDING_TABLES, LINE_COLUMNS
from thermoline.sources.raw import Sources
from thermoline.sources.scratch import scratch_path
from thermoline.sources.store import TableStore


def scan_source(
    spark: SparkSession, source: str, name: str = "sensor_readings"
) -> DataFrame:
    """Read an input table by name."""
    return Sources(spark, source)[name]


def stage_products(spark: SparkSession, source: str) -> DataFrame:
    """Read the products table with its declared schema."""
    return Sources(spark, source)["products"]


def stage_carriers(spark: SparkSession, source: str) -> DataFrame:
    """Read the carriers table with its declared schema."""
    return Sources(spark, source)["carriers"]


def stage_routes(spark: SparkSession, source: str) -> DataFrame:
    """Read the routes table with its declared schema."""
    return Sources(spark, source)["routes"]


def stage_shipments(spark: SparkSession, source: str) -> DataFrame:
    """Read the shipments table with its declared schema."""
    return Sources(spark, source)["shipments"]


def stage_legs(spark: SparkSession, source: str) -> DataFrame:
    """Read the shipment legs table with its declared schema."""
    return Sources(spark, source)["shipment_legs"]


def stage_readings(spark: SparkSession, source: str) -> DataFrame:
    """Read the sensor readings table with its declared schema."""
    return Sources(spark, source)["sensor_readings"]


def stage_events(spark: SparkSession, source: str) -> DataFrame:
    """Read the shipment events table with its declared schema."""
    return Sources(spark, source)["shipment_events"]


def export_csv(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Export the seven raw tables to CSV and return the sensor readings read back from the export."""
    destination = destination or scratch_path(spark, "export")
    csv_files.export_csv(spark, Sources(spark, source).verified(), destination)
    return csv_files.read_csv(spark, destination, "sensor_readings")


def validate_landing_lines(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Return the validation status of each landing line, and store rejected lines with their raw text."""
    store = _load(spark, Sources(spark, source)["landing_lines"], destination)
    table_names = (*map(landing.landed, LANDING_TABLES), landing.REJECTED_LINES)
    return union_all(
        store.read(name).select(*LINE_COLUMNS, "status") for name in table_names
    )


def load_landing_readings(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Load sensor readings from the landing lines as typed rows with source file lineage."""
    lines = Sources(spark, source)["landing_lines"].filter(
        "source_table = 'sensor_readings'"
    )
    readings = _load(spark, lines, destination).read(landing.landed("sensor_readings"))
    return readings.select("line_id", "file_name", *SCHEMAS["sensor_readings"].names)


def merge_landing_batch(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Upsert the landing lines into copies of their target tables and return each record's merge action."""
    sources = Sources(spark, source)
    store = TableStore(spark, destination or scratch_path(spark, "merged"))
    landing.copy_missing_tables(store, sources.verified(LANDING_TABLES))
    merge_actions = landing.merge_batch(store, sources["landing_lines"])
    store.publish()
    return merge_actions


def conform_carrier_readings(spark: SparkSession, source: str) -> DataFrame:
    """Conform carrier messages to the sensor readings format."""
    sources = Sources(spark, source)
    return carrier_records.conform_carrier_readings(
        sources["carrier_readings"], sources["shipment_legs"]
    )


def reconcile_carrier_readings(spark: SparkSession, source: str) -> DataFrame:
    """Compute the difference between sensor readings and carrier-reported readings for each leg."""
    readings = Sources(spark, source)["sensor_readings"]
    return carrier_records.reconcile_carrier_readings(
        conform_carrier_readings(spark, source), readings
    )


def absorb_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Normalize carrier feed lines to the sensor readings format, handling schema drift and unit changes."""
    models = Models.at(spark, source)
    lines, aliases, legs = (
        models.raw[name]
        for name in ("carrier_feed_lines", "feed_columns", "shipment_legs")
    )
    return normalize_feed_lines(lines, aliases, legs, models.leg_ranges)


def _load(spark: SparkSession, lines: DataFrame, destination: str | None) -> TableStore:
    store = TableStore(spark, destination or scratch_path(spark, "landed"))
    landing.load_lines(store, lines)
    store.publish()
    return store
