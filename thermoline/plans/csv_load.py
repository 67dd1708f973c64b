"""Load the seven CSV sources into raw tables atomically. If any source is unreadable, no table is replaced."""

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators.profiling import profile_volumes
from thermoline.operators.relational import create_literal_df
from thermoline.schemas import RAW_TABLES
from thermoline.session import map_concurrently
from thermoline.sources.csv_files import (
    DetectedColumn,
    detect_types,
    read_csv,
    read_csv_tables,
    cast_to_detected_types,
)
from thermoline.sources.store import TableStore


def ingest_csv(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Load the sources with their declared schemas, and return the size of each stored table."""
    store = TableStore(spark, destination)
    tables = store.replace_all(read_csv_tables(spark, source))
    store.publish()
    return profile_volumes(tables)


def ingest_csv_detecting_types(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Load the sources with schema inference, and return each column's inferred type and non-null count."""
    store = TableStore(spark, destination)

    def load_table(table: str) -> list[DetectedColumn]:
        raw = read_csv(spark, source, table, declared=False)
        columns = detect_types(raw)
        store.replace(table, cast_to_detected_types(raw, columns))
        return columns

    columns_by_table = map_concurrently(spark, RAW_TABLES, load_table)
    store.publish()
    return create_literal_df(
        spark,
        [
            (table, column.name, position, column.type_name, column.n_values)
            for table, columns in columns_by_table.items()
            for position, column in enumerate(columns, start=1)
        ],
        "table_name string, column_name string, column_no bigint, detected_type string, n_values bigint",
    )
