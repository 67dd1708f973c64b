"""Quarantine raw rows that would fail a build, cascading to the rows that reference them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.operators.check_suite import Check
from thermoline.operators.quarantine import with_quarantine_reason
from thermoline.operators.relational import Tables, union_all
from thermoline.plans.quality import RAW_CHECKS
from thermoline.schemas import RAW_TABLES, get_key_column
from thermoline.session import map_concurrently
from thermoline.sources.store import TableStore

# Nulls in these columns pass the raw checks but fail the downstream model checks.
_CHECKS = (
    *RAW_CHECKS,
    Check("not_null", "shipment_legs", "has_cold_chain_break"),
    Check("not_null", "sensor_readings", "device_id"),
    Check("not_null", "sensor_readings", "temperature_value"),
)

_DEPENDENCY_ORDER = (
    ("products", "carriers", "routes"),
    ("shipments",),
    ("shipment_legs",),
    ("sensor_readings", "shipment_events"),
)


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that stores rows quarantined from `table`."""
    return f"quarantined_{table}"


def quarantine(spark: SparkSession, raw: Tables, destination: str) -> DataFrame:
    """Split each raw table into valid and quarantined rows.

    Valid rows keep the original table name, so the destination can be used as the source of a build. Invalid rows are
    stored with their reason under `quarantine_table_name`. Returns the table, id and reason of each quarantined row.
    """
    store = TableStore(spark, destination)
    valid_tables: dict[str, DataFrame] = {}

    def split_table(table: str) -> DataFrame:
        checked = with_quarantine_reason(
            raw[table],
            [check for check in _CHECKS if check.table == table],
            valid_tables,
        )
        target_table = F.expr(
            f"IF(reason IS NULL, '{table}', '{quarantine_table_name(table)}')"
        )
        return store.split(
            checked,
            target_table,
            {table: raw[table].columns, quarantine_table_name(table): checked.columns},
        )[table]

    for tables in _DEPENDENCY_ORDER:
        valid_tables |= map_concurrently(spark, tables, split_table)
    store.publish()
    return union_all(
        store.read(quarantine_table_name(table)).selectExpr(
            f"'{table}' AS table_name", f"{get_key_column(table)} AS row_id", "reason"
        )
        for table in RAW_TABLES
    )
