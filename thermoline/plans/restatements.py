"""Impact analysis for a landed batch: which fact rows it changes, and why."""

from pyspark.sql import DataFrame

from thermoline.operators.relational import Tables, filter_by_keys
from thermoline.plans.landing import copy_missing_tables, merge_batch
from thermoline.plans.models import Models
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.schemas import DOUBLE
from thermoline.session import run_concurrently
from thermoline.sources.scratch import materialize, scratch_path
from thermoline.sources.store import TableStore

RESTATEMENTS = "restatements"
TOLERANCE = 1e-9

_MERGED_TABLES = ("shipments", "shipment_legs", "sensor_readings")
_CAUSES = ("leg_changed", "shipment_changed", "has_new_readings", "drift_flipped")


def explain_restatements(
    raw: Tables, lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per leg whose fact row `lines` would insert, delete or update, with changed columns and causes.

    The batch is merged into scratch copies, so the raw tables are not modified.
    """
    spark = lines.sparkSession
    scratch_store = TableStore(spark, scratch_path(spark, "restated"))
    copy_missing_tables(scratch_store, {name: raw[name] for name in _MERGED_TABLES})
    source_changes = merge_batch(scratch_store, lines, _MERGED_TABLES).filter(
        "action <> 'unchanged'"
    )
    merged = {**raw, **{name: scratch_store.read(name) for name in _MERGED_TABLES}}
    before = Models(raw, rules)
    after = Models(merged, rules)
    changes = diff_fact_tables(
        *run_concurrently(
            spark, lambda: before.shipment_conditions, lambda: after.shipment_conditions
        )
    )

    def get_affected_rows(table: str, changed_table: str, join_key: str) -> DataFrame:
        changed_keys = source_changes.filter(
            f"source_table = '{changed_table}'"
        ).selectExpr(f"row_id AS {join_key}")
        return merged[table].join(changed_keys, join_key, "left_semi")

    flagged = before.device_drift.union(after.device_drift).filter("is_drift_flagged")
    changed_devices = materialize(
        flagged.groupBy("device_id").count().filter("count = 1")
    )
    rows_by_cause = (
        get_affected_rows("shipment_legs", "shipment_legs", "leg_id"),
        get_affected_rows("shipment_legs", "shipments", "shipment_id"),
        get_affected_rows("sensor_readings", "sensor_readings", "reading_id"),
        filter_by_keys(merged["sensor_readings"], changed_devices, "device_id"),
    )
    for cause, affected_rows in zip(_CAUSES, rows_by_cause):
        changes = changes.join(
            affected_rows.selectExpr("leg_id", f"true AS {cause}").distinct(),
            "leg_id",
            "left",
        )
    return changes.fillna(False, list(_CAUSES))


def diff_fact_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `leg_id`, `change_type` and `changed_columns` for each leg that differs between two fact tables."""

    def build_diff_expr(name: str) -> str:
        is_close = (
            f"abs(old.{name} - new.{name}) <= {TOLERANCE}"
            if before.schema[name].dataType == DOUBLE
            else "false"
        )
        return f"IF(old.{name} <=> new.{name} OR {is_close}, NULL, '{name}')"

    changed_columns_expr = (
        f"concat_ws(',', {', '.join(map(build_diff_expr, before.columns))})"
    )
    return (
        before.selectExpr("leg_id", "struct(*) AS old")
        .join(after.selectExpr("leg_id", "struct(*) AS new"), "leg_id", "full")
        .selectExpr(
            "leg_id",
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change_type",
            f"IF(old IS NULL OR new IS NULL, NULL, {changed_columns_expr}) AS changed_columns",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )
