"""Helpers for building small test tables and comparing results with DuckDB."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from thermoline.operators.hot_groups import HOT_ROWS_SETTING, HOT_SHARE_SETTING
from thermoline.queries import expand_sql_definitions
from thermoline.schemas import SCHEMAS

# DST starts on this day in the test session's time zone (New York): clocks skip from 02:00 to 03:00.
START = datetime(2024, 3, 10, 1, 30)

# Force large-table query plans: disable automatic broadcast joins and treat any key with 10% of the rows as hot.
LARGE_SCALE_CONF = {
    HOT_ROWS_SETTING: "10",
    HOT_SHARE_SETTING: "0.1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_DUCKDB_TYPES = {"string": "varchar", "timestamp_ntz": "timestamp"}

Records = Sequence[Mapping]


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    return START + timedelta(minutes=minutes, seconds=seconds)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def run_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run `check` on the `name` parameter of each selected test that uses the calling fixture.

    A single small query leaves most cores idle, so several run concurrently. Each test calls `result()` on its future.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check, name) for name in names}


def record(table: str, *values) -> dict:
    """Build a record by assigning `values` to the table's leading columns."""
    return dict(zip(SCHEMAS[table].names, values))


def reading(
    reading_id: str,
    leg_id: str,
    device_id: str,
    timestamp: datetime | None,
    value: float | None = 5.0,
    unit="C",
) -> dict:
    return record(
        "sensor_readings",
        reading_id,
        leg_id,
        device_id,
        timestamp,
        timestamp,
        value,
        unit,
    )


def leg(leg_id: str, shipment_id: str = "S1") -> dict:
    """Build a record for a one-hour, 100 km shipment leg."""
    return record(
        "shipment_legs", leg_id, shipment_id, 1, "D1", 100.0, at(0), at(60), True, False
    )


def build_valid_tables() -> dict[str, list[dict]]:
    """Build tables that pass every check: one shipment (safe range 2-8 C) with one safe leg and one at-risk leg."""
    return {
        "products": [record("products", "P1", "Curd", 2.0, 8.0)],
        "carriers": [record("carriers", "C1", "Haulage", "diesel", 0.9)],
        "routes": [record("routes", "R1", "A", "B", "truck", 200.0)],
        "shipments": [record("shipments", "S1", "P1", "R1", "C1", START.date())],
        "shipment_legs": [leg("L1"), leg("L2")],
        "sensor_readings": [
            reading("M1", "L1", "D1", at(0)),
            reading("M2", "L2", "D1", at(0), 50.0, "F"),
        ],
        "shipment_events": [
            record("shipment_events", "E1", "S1", "L1", "picked_up", at(0), at(1))
        ],
    }


def to_arrow_table(table: str, records: Records) -> pa.Table:
    """Convert records to an Arrow table with the input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table]))


def frame(spark: SparkSession, table: str, records: Records) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, records), SCHEMAS[table])


def append_parquet_file(source_dir: Path, table: str, records: Records) -> None:
    """Append a Parquet part file to a table in the source directory."""
    table_dir = Path(source_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, records),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_source(
    source_dir: Path, tables: Mapping[str, Records], files: int = 1
) -> str:
    """Write each input table round-robin to `files` part files and return the directory. Omitted tables are empty."""
    for table in SCHEMAS:
        for file_idx in range(files):
            append_parquet_file(
                source_dir, table, tables.get(table, [])[file_idx::files]
            )
    return str(source_dir)


def connect_duckdb(source: str):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(source: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB and return its rows. `{name}` placeholders expand to query definitions."""
    return connect_duckdb(source).execute(expand_sql_definitions(sql)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected_schema = [
        (name, data_type.lower())
        for name, data_type, *_ in fetch_sql_rows(source, f"DESCRIBE {sql}")
    ]
    actual_schema = [
        (name, _DUCKDB_TYPES.get(data_type, data_type)) for name, data_type in df.dtypes
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(collect_rows(df), fetch_sql_rows(source, sql))


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
