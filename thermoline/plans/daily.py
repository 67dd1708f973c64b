"""Scheduled daily job: ingest a batch, rebuild all models and summarise the changes."""

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators.profiling import profile_volumes
from thermoline.operators.relational import Tables
from thermoline.operators.reports import new_risk_flags
from thermoline.plans.build import CHECK_RESULTS, rebuild
from thermoline.plans.landing import (
    copy_missing_tables,
    merge_batch,
    filter_unloaded_lines,
)
from thermoline.plans.models import FACT
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.schemas import RAW_TABLES
from thermoline.session import run_concurrently
from thermoline.sources.raw import Sources
from thermoline.sources.scratch import scratch_path, scratch_scope
from thermoline.sources.store import TableStore

RUN_SUMMARY = "run_summary"


def run_daily_batch(
    spark: SparkSession,
    source: str,
    lines: DataFrame,
    destination: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge landed `lines` into the destination's raw tables, rebuild the gold tables and return the run summary.

    The first run copies the raw tables from `source`. Raw tables, gold tables, check results and summary are published
    atomically, so a failed run changes nothing. A run with no new lines returns the previous summary.
    """
    store = TableStore(spark, destination)
    has_previous_run = RUN_SUMMARY in store
    if has_previous_run and filter_unloaded_lines(store, lines).isEmpty():
        return store.read(RUN_SUMMARY)
    initial_tables = {} if has_previous_run else Sources(spark, source).verified()

    def get_baseline_snapshot() -> Tables:
        if has_previous_run:
            return _read_snapshot(TableStore(spark, destination))
        baseline_store = TableStore(spark, scratch_path(spark, "baseline"))
        rebuild(baseline_store, initial_tables, rules)
        return initial_tables | _read_snapshot(baseline_store)

    def merge_and_rebuild() -> Tables:
        copy_missing_tables(store, initial_tables)
        merge_batch(store, lines)
        rebuild(store, {name: store.read(name) for name in RAW_TABLES}, rules)
        return _read_snapshot(store)

    with scratch_scope(spark):
        summary = store.replace(
            RUN_SUMMARY,
            _summarize(
                *run_concurrently(spark, get_baseline_snapshot, merge_and_rebuild)
            ),
        )
    store.publish()
    return summary


def _read_snapshot(store: TableStore) -> dict[str, DataFrame]:
    return {
        name: store.read(name)
        for name in (*RAW_TABLES, FACT, CHECK_RESULTS)
        if name in store
    }


def _summarize(before: Tables, after: Tables) -> DataFrame:
    counts = _summary_counts(before, "previous_value").join(
        _summary_counts(after, "current_value"), ["section", "item"]
    )
    newly_at_risk = new_risk_flags(after[FACT], before[FACT])
    return counts.union(
        newly_at_risk.selectExpr(
            "'new_risk'", "leg_id", "previous_minutes", "minutes_out_of_range"
        )
    )


def _summary_counts(snapshot: Tables, value_column: str) -> DataFrame:
    def count_by_condition(section: str, df: DataFrame, **conditions: str) -> DataFrame:
        counts = df.selectExpr(
            *(
                f"count_if({condition}) AS {item}"
                for item, condition in conditions.items()
            )
        )
        return counts.unpivot([], list(conditions), "item", value_column).selectExpr(
            f"'{section}'", "*"
        )

    table_sizes = profile_volumes(
        {name: snapshot[name] for name in (*RAW_TABLES, FACT)}
    )
    check_counts = count_by_condition(
        "checks", snapshot[CHECK_RESULTS], passed="failures = 0", failed="failures > 0"
    )
    risk_counts = count_by_condition(
        "verdicts",
        snapshot[FACT],
        at_risk="spoilage_risk_flag",
        not_at_risk="NOT spoilage_risk_flag",
        unscoreable="spoilage_risk_flag IS NULL",
    )
    row_counts = table_sizes.selectExpr(
        "'rows' AS section", "table_name AS item", f"n_rows AS {value_column}"
    )
    return row_counts.union(check_counts).union(risk_counts)
