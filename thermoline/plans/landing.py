"""Ingest batches of landed CSV lines and merge them into the raw tables.

These steps only stage changes in a `TableStore`. The caller publishes it, so each batch is applied atomically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.operators.relational import (
    Tables,
    filter_by_keys,
    join_aggregate,
    union_all,
)
from thermoline.schemas import SCHEMAS, get_key_column
from thermoline.session import run_concurrently, map_concurrently
from thermoline.sources.landing import (
    LANDING_TABLES,
    LINE_COLUMNS,
    read_landing_files,
    validate_lines,
    with_typed_fields,
)
from thermoline.sources.partitioned import Partitioned
from thermoline.sources.scratch import materialize
from thermoline.sources.store import TableStore

REJECTED_LINES = "rejected_lines"
LOADED_LINES = "loaded_lines"
LOADED_FILES = "loaded_files"

# Shipments and legs can receive corrections; readings and scan events are append-only.
UPSERT_TABLES = {
    "shipments": Partitioned("shipments", "ship_date", ("shipment_id",)),
    "shipment_legs": Partitioned("shipment_legs", "leg_start_ts", ("leg_id",)),
}

_LINE_KEY = ("source_table", "file_name", "line_no")
_DIGEST = "unhex(md5(nvl(line_text, ''))) AS digest"
_NULL_FILE_VERSION = "string(NULL) AS file_version"


def landed(table: str) -> str:
    """Return the name of the staging table that stores the accepted lines of `table` as typed rows."""
    return f"landed_{table}"


def read_new_files(store: TableStore, landing_dir: str) -> DataFrame:
    """Read lines from the files in `landing_dir` that are new or have changed since they were last loaded."""
    return read_landing_files(
        store.spark,
        landing_dir,
        store.read(LOADED_FILES) if LOADED_FILES in store else None,
    )


def filter_unloaded_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Return the lines not loaded by an earlier batch, regardless of arrival order.

    A line is identified by its file, line number and text digest. Previously loaded text is treated as new only if it
    was superseded by a correction and is now redelivered with a higher line id.
    """
    if LOADED_LINES not in store:
        return lines
    versions = filter_by_keys(store.read(LOADED_LINES), lines, "file_name").groupBy(
        *_LINE_KEY
    )
    versions = versions.agg(
        F.expr("sort_array(collect_set(struct(line_id, digest)), false) AS versions")
    )
    is_loaded = "exists(versions, old -> old.digest = digest AND (old.line_id >= line_id OR old = versions[0]))"
    lines_with_versions = join_aggregate(
        lines.selectExpr("*", _DIGEST), versions, list(_LINE_KEY)
    )
    return lines_with_versions.filter(f"{is_loaded} IS NOT TRUE").select(*lines.columns)


def load_lines(store: TableStore, lines: DataFrame) -> dict[str, DataFrame]:
    """Parse the unloaded lines once and append each to its `landed` table or to the rejected lines table.

    Rejected lines keep their text and status. Returns the appended rows, keyed by table name.
    """
    parsed = with_typed_fields(
        validate_lines(filter_unloaded_lines(store, lines))
    ).selectExpr("*", _DIGEST)
    metadata_columns = [*LINE_COLUMNS, "digest"]
    columns = {
        landed(table): [*metadata_columns, "status", *SCHEMAS[table].names]
        for table in LANDING_TABLES
    }
    appended = store.split(
        parsed.withColumn(
            "line_text", F.expr("IF(status = 'accepted', NULL, line_text)")
        ),
        F.expr(
            f"IF(status = 'accepted', '{landed('')}' || source_table, '{REJECTED_LINES}')"
        ),
        columns | {REJECTED_LINES: [*metadata_columns, "status", "line_text"]},
        append=True,
    )
    files = lines.groupBy(
        "file_name",
        (
            "file_version"
            if "file_version" in lines.columns
            else F.expr(_NULL_FILE_VERSION)
        ),
    )
    run_concurrently(
        store.spark,
        lambda: store.append(
            LOADED_LINES,
            union_all(df.select(metadata_columns) for df in appended.values()),
        ),
        lambda: store.append(
            LOADED_FILES, files.agg(F.expr("max(line_id) AS last_line_id"))
        ),
    )
    return appended


def copy_missing_tables(store: TableStore, raw: Tables) -> None:
    """Copy any raw tables that are not yet in the store. The source tables are never modified."""

    def copy_table(name: str) -> DataFrame:
        return (
            UPSERT_TABLES[name].append(store, raw[name])
            if name in UPSERT_TABLES
            else store.replace(name, raw[name])
        )

    map_concurrently(
        store.spark, [name for name in raw if name not in store], copy_table
    )


def merge_batch(
    store: TableStore, lines: DataFrame, tables: Sequence[str] = LANDING_TABLES
) -> DataFrame:
    """Load `lines` and merge the latest version of each record into the store's raw `tables`.

    The highest line id takes precedence, including across batches. Returns one row per record with its latest line id
    in this batch, its version count and the merge action.
    """
    loaded = load_lines(store, lines)
    merge_results = map_concurrently(
        store.spark,
        tables,
        lambda table: _merge_table(store, table, loaded[landed(table)]),
    )
    return union_all(merge_results.values())


def _merge_table(store: TableStore, table: str, accepted: DataFrame) -> DataFrame:
    key = get_key_column(table)
    record_expr = f"struct({', '.join(SCHEMAS[table].names)})"
    latest_records = accepted.groupBy(key).agg(
        F.expr(f"max_by({record_expr}, line_id) AS new"),
        F.expr("max(line_id) AS line_id"),
        F.expr("count(*) AS versions"),
    )
    target_rows = filter_by_keys(store.read(table), accepted, key)
    if table in UPSERT_TABLES:
        landed_history = filter_by_keys(store.read(landed(table)), accepted, key)
        latest_line_ids = landed_history.groupBy(key).agg(
            F.expr("max(line_id) AS latest_line_id")
        )
        existing = target_rows.selectExpr(key, f"{record_expr} AS old").join(
            latest_line_ids, key
        )
        is_current = "old <=> new OR line_id < latest_line_id"
    else:
        existing = materialize(target_rows.selectExpr(key, "true AS old").distinct())
        is_current = "true"
    action_expr = f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_current} THEN 'unchanged' ELSE 'updated' END"
    classified = latest_records.join(existing, key, "left").withColumn(
        "action", F.expr(action_expr)
    )
    if table in UPSERT_TABLES:
        classified = materialize(classified)
        changes = classified.filter("action <> 'unchanged'").select("new.*")
        UPSERT_TABLES[table].upsert(
            store,
            changes,
            withdraw=classified.filter("action = 'updated'").select("old.*"),
        )
    else:
        # Skip materialization: only this write needs the full records, and the merge report reads just their ids.
        store.append(table, classified.filter("action = 'inserted'").select("new.*"))
    return classified.selectExpr(
        f"'{table}' AS source_table",
        f"{key} AS row_id",
        "line_id",
        "versions",
        "action",
    )
