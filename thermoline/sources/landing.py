"""Validate landed CSV lines and cast their fields. Invalid lines never fail the job."""

from collections import defaultdict
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.functions.csv_text import parse_csv_fields, is_valid_literal
from thermoline.functions.text import sql_string
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.relational import create_literal_df
from thermoline.schemas import SCHEMAS, STRING
from thermoline.sources.scratch import materialize

# Tables that receive incremental batches. Master data tables do not.
LANDING_TABLES = ("shipments", "shipment_legs", "sensor_readings", "shipment_events")
LINE_COLUMNS = ("line_id", "source_table", "file_name", "line_no")


def read_landing_files(
    spark: SparkSession, folder: str, loaded_files: DataFrame | None = None
) -> DataFrame:
    """Read the lines of `<folder>/<day>/<table>[-<suffix>].csv` with the `landing_lines` schema plus `file_version`.

    Line IDs are assigned in file name order, so a later day holds the newer version of a record. Files listed in
    `loaded_files` by `file_name` and `file_version` are skipped, and IDs continue from its maximum `last_line_id`.
    """
    file_key_exprs = [
        "substring_index(_metadata.file_path, '/', -2) AS file_name",
        "_metadata.file_size || '@' || unix_micros(_metadata.file_modification_time) AS file_version",
    ]
    join_keys = ["file_name", "file_version"]
    last_id = 0
    files = (
        spark.read.format("binaryFile")
        .load(f"{folder}/*/*.csv")
        .selectExpr("_metadata.file_path", *file_key_exprs)
    )
    if loaded_files is not None:
        files, last_id = (
            files.join(loaded_files, join_keys, "left_anti"),
            loaded_files.agg(F.max("last_line_id")).first()[0] or 0,
        )
    text_df = spark.read.text(f"{folder}/*/*.csv")
    lines = materialize(
        text_df.filter(
            F.col("_metadata.file_path").isin(
                [row.file_path for row in files.collect()]
            )
        ).selectExpr(
            *file_key_exprs,
            "regexp_extract(_metadata.file_name, '^[^-.]*', 0) AS source_table",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    line_counts = sorted(lines.groupBy("file_name").count().collect())
    id_offsets = zip(
        (name for name, _ in line_counts),
        accumulate((count for _, count in line_counts), initial=last_id),
    )
    return (
        OrderedGroups.of(lines, "file_name", ["block", "position"])
        .with_running(line_no=("sum", "1"))
        .join(
            create_literal_df(
                spark, list(id_offsets), "file_name string, ids_before bigint"
            )
        )
        .rows()
        .withColumn("line_id", F.expr("ids_before + line_no"))
        .select(*LINE_COLUMNS, "line_text", "file_version")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed `fields` and its `status`: 'accepted' or the first rejection reason."""
    status = reduce(
        lambda acc, table: F.when(
            F.expr(f"source_table = '{table}'"), _line_status(table)
        ).otherwise(acc),
        LANDING_TABLES,
        F.lit("unknown_table"),
    )
    return lines.withColumn("fields", parse_csv_fields("line_text")).withColumn(
        "status", status
    )


def with_typed_fields(validated_df: DataFrame) -> DataFrame:
    """Add typed columns for all landing tables. Accepted lines populate their own table's columns; the rest are null."""
    when_clauses, types = defaultdict(list), {}
    for table in LANDING_TABLES:
        for position, field in enumerate(SCHEMAS[table]):
            when_clauses[field.name].append(f"WHEN '{table}' THEN fields[{position}]")
            types[field.name] = field.dataType.simpleString()

    def cast_field(name: str) -> Column:
        value_sql = f"CASE IF(status = 'accepted', source_table, NULL) {' '.join(when_clauses[name])} END"
        return F.expr(f"try_cast(nullif({value_sql}, '') AS {types[name]})")

    return validated_df.withColumns(
        {name: cast_field(name) for name in when_clauses}
    ).drop("fields")


def _line_status(table: str) -> Column:
    schema = SCHEMAS[table]
    type_checks = (
        F.expr(f"get(fields, {position}) = ''")
        | is_valid_literal(f"get(fields, {position})", field.dataType)
        for position, field in enumerate(schema)
        if field.dataType != STRING
    )
    return (
        F.when(F.expr("nvl(line_text, '') = ''"), "blank")
        .when(
            F.expr(f"fields = array({', '.join(map(sql_string, schema.names))})"),
            "header",
        )
        .when(F.expr(f"array_size(fields) IS DISTINCT FROM {len(schema)}"), "malformed")
        .when(F.expr("get(fields, 0) = ''"), "missing_id")
        .when(reduce(and_, type_checks), "accepted")
        .otherwise("bad_value")
    )
