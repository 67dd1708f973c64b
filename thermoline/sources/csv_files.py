"""CSV export, reading and type inference for the raw tables. Files are UTF-8 with a header row."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.functions.csv_text import (
    DATE_PATTERN,
    HOUR_MINUTE_PATTERN,
    has_valid_quoting,
    is_valid_literal,
)
from thermoline.operators.relational import Tables
from thermoline.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    RAW_TABLES,
    SCHEMAS,
    STRING,
    TIMESTAMP,
)
from thermoline.session import map_concurrently
from thermoline.sources.csv_records import read_records
from thermoline.sources.files import Folder

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_CORRUPT_RECORD_COLUMN = "_damaged_record"
_RECORDS_PER_FILE = 1_000_000
_EXPORT_PATTERN = "export-" + "[0-9]" * 6

# Candidate types from most to least specific, and patterns that accept more formats than landing validation does.
DETECTED_TYPES = {
    "boolean": BOOLEAN,
    "integer": BIGINT,
    "float": DOUBLE,
    "date": DATE,
    "timestamp": TIMESTAMP,
}
_EXTENDED_TYPE_PATTERNS = {
    "float": "[-+]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][-+]?[0-9]++)?",
    "timestamp": f"{DATE_PATTERN}[ T]{HOUR_MINUTE_PATTERN}(:[0-5][0-9]([.][0-9]++)?)?",
}
_TYPE_BITS = {name: 1 << position for position, name in enumerate(DETECTED_TYPES)}
_PREVIEW_ROWS = 100


@dataclass(frozen=True)
class DetectedColumn:
    name: str
    type_name: str
    n_values: int


def export_csv(spark: SparkSession, tables: Tables, destination: str) -> str:
    """Write each table to `<destination>/export-<number>/<table>` and return the export folder's path.

    Nulls are written as empty fields. Readers use the highest-numbered export with a `_SUCCESS` marker, so a new
    export becomes visible only once it is complete. Older exports are not deleted; see `list_superseded_exports`.
    """
    root = Folder(spark, destination)
    folder = f"export-{1 + max((int(name[-6:]) for name in root.find(_EXPORT_PATTERN)), default=0):06d}"

    def export_table(name: str) -> None:
        writer = tables[name].write.options(
            **_DIALECT,
            **_WRITE_OPTIONS,
            header=True,
            maxRecordsPerFile=_RECORDS_PER_FILE,
        )
        writer.csv(root / f"{folder}/{name}")

    map_concurrently(spark, tables, export_table)
    root.create_text(f"{folder}/_SUCCESS", "", f"{folder}/_SUCCESS.draft")
    return root / folder


def list_superseded_exports(spark: SparkSession, destination: str) -> list[str]:
    """Return the paths of the exports under `destination` that are older than the latest complete export."""
    root = Folder(spark, destination)
    current = _current_export(root)
    return [
        root / name for name in sorted(root.find(_EXPORT_PATTERN)) if name < current
    ]


def read_csv(
    spark: SparkSession, source: str, table: str, declared: bool = True
) -> DataFrame:
    """Read `<source>/<table>.csv` or the folder `<source>/<table>`, with the declared schema or as string columns.

    `source` may also be an export destination. A missing source or mismatched header raises immediately. A malformed
    record, such as a line of spaces, fails the Spark job when the rows are evaluated.
    """
    folder = Folder(spark, f"{source}/{_current_export(Folder(spark, source))}")
    name = next((name for name in (f"{table}.csv", table) if folder.has(name)), None)
    if name is None:
        raise FileNotFoundError(
            f"{source} holds neither {table}.csv nor a folder {table}."
        )
    header, records = read_records(
        spark, folder / name, SCHEMAS[table].names if declared else None
    )
    types = (
        [field.dataType.simpleString() for field in SCHEMAS[table]]
        if declared
        else ["string"] * len(header)
    )
    schema_ddl = ", ".join(
        f"field_{i} {data_type}" for i, data_type in enumerate(types)
    )
    options = _DIALECT | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    parsed = F.when(
        has_valid_quoting("record"),
        F.from_csv("record", f"{schema_ddl}, {_CORRUPT_RECORD_COLUMN} string", options),
    )
    raise_error_sql = (
        "raise_error('Malformed record in ' || file || ': ' || left(record, 200))"
    )
    validated_df = records.withColumn("row", parsed).selectExpr(
        f"IF(row IS NULL OR row.{_CORRUPT_RECORD_COLUMN} IS NOT NULL, {raise_error_sql}, row) AS row"
    )
    return validated_df.select("row.*").drop(_CORRUPT_RECORD_COLUMN).toDF(*header)


def read_csv_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read all seven raw tables with their declared schemas."""
    return map_concurrently(
        spark, RAW_TABLES, lambda table: read_csv(spark, source, table)
    )


def detect_types(df: DataFrame) -> list[DetectedColumn]:
    """Infer each string column's type as the first of `DETECTED_TYPES` that matches all its values, or 'string'.

    A small sample eliminates most types, so the full scan only tests the remaining candidates.
    """
    positional_df = _with_positional_names(df)
    sample_results = _narrow_types(
        positional_df.limit(_PREVIEW_ROWS),
        [list(DETECTED_TYPES)] * len(positional_df.columns),
    )
    full_results = _narrow_types(positional_df, [types for types, _ in sample_results])
    return [
        DetectedColumn(name, types[0] if types and n_values else "string", n_values)
        for name, (types, n_values) in zip(df.columns, full_results)
    ]


def cast_to_detected_types(df: DataFrame, columns: list[DetectedColumn]) -> DataFrame:
    """Cast string columns to their detected types."""
    positional_df = _with_positional_names(df)
    casts = (
        positional_df[i].cast(DETECTED_TYPES.get(column.type_name, STRING))
        for i, column in enumerate(columns)
    )
    return positional_df.select(*casts).toDF(*df.columns)


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns to `field_<index>` so that they never need quoting, whatever the header contains."""
    return df.toDF(*(f"field_{i}" for i in range(len(df.columns))))


def _narrow_types(
    df: DataFrame, candidate_types: list[list[str]]
) -> list[tuple[list[str], int]]:
    """Return, for each column, the candidate types that match all its values and its non-null count."""
    column_stats = df.agg(
        *(
            F.struct(F.bit_and(_matching_type_mask(c, types)), F.count(c))
            for c, types in zip(df.columns, candidate_types)
        )
    ).first()
    return [
        ([name for name in types if not n_values or mask & _TYPE_BITS[name]], n_values)
        for types, (mask, n_values) in zip(candidate_types, column_stats)
    ]


def _matching_type_mask(column: str, candidate_types: list[str]) -> Column:
    """Return a `_TYPE_BITS` bitmask of the types a value matches. Only integers set two bits: integer and float."""
    mask = F.when(F.isnull(column), None)
    for name in candidate_types:
        bits = _TYPE_BITS[name] | (_TYPE_BITS["float"] if name == "integer" else 0)
        mask = mask.when(
            is_valid_literal(
                column, DETECTED_TYPES[name], _EXTENDED_TYPE_PATTERNS.get(name)
            ),
            bits,
        )
    return mask.otherwise(0)


def _current_export(root: Folder) -> str:
    """Return the name of the latest complete export, or an empty string if there is none."""
    return max(root.find(f"{_EXPORT_PATTERN}/_SUCCESS"), default="").removesuffix(
        "/_SUCCESS"
    )
