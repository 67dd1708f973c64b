"""Split CSV files into records, using the same rules regardless of file size.

A record ends at an unquoted LF or CRLF. The first line of a file is its header; empty lines and repeated headers are
skipped. Files are always read as line-based input splits. Records are then reassembled for any file that contains
multiline quoted fields.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from thermoline.functions.csv_text import parse_csv_fields
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.sources.scratch import materialize

_LINE_ORDER_COLUMNS = ["block", "position"]
_HAS_ODD_QUOTES = """contains(line, '"') AND regexp_count(line, '"') % 2 = 1"""


class MalformedCsvError(ValueError):
    """Raised when a CSV source has a missing or mismatched header, or an unclosed quote."""


def read_records(
    spark: SparkSession, path: str, header: list[str] | None = None
) -> tuple[list[str], DataFrame]:
    """Return the column names and a (`file`, `record`) DataFrame. The names must match `header` if it is given."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    file_stats = _describe_files(lines)
    if not file_stats:
        raise MalformedCsvError(f"{path} has no header.")
    header = header or file_stats[0].names
    for stats in file_stats:
        if not stats.names or stats.names != header:
            raise MalformedCsvError(
                f"The header of {stats.file} is {stats.header!r}; it should name {header}."
            )
        if stats.open_lines % 2:
            raise MalformedCsvError(f"A quote in {stats.file} is never closed.")

    is_multiline_file = F.col("file").isin(
        [stats.file for stats in file_stats if stats.open_lines]
    )
    records = lines.select("file", "line")
    if any(stats.open_lines for stats in file_stats):
        records = records.filter(~is_multiline_file).union(
            _merge_multiline_records(lines.filter(is_multiline_file))
        )
    records = records.selectExpr("file", f"{_strip_trailing_cr('line')} AS record")
    return header, records.filter(
        ~F.col("record").isin("", *{stats.header for stats in file_stats})
    )


def _describe_files(lines: DataFrame) -> list[Row]:
    """Collect each file's header and its count of lines with unbalanced quotes.

    This brings one row per file to the driver, no more than Spark's own file listing.
    """
    lines_by_file = lines.filter(r"line NOT IN ('', '\r')").groupBy("file")
    return (
        lines_by_file.agg(
            F.expr(f"min_by(line, struct({', '.join(_LINE_ORDER_COLUMNS)})) AS line"),
            F.expr(f"count_if({_HAS_ODD_QUOTES}) AS open_lines"),
        )
        .selectExpr("file", "open_lines", f"{_strip_trailing_cr('line')} AS header")
        .withColumn("names", parse_csv_fields("header"))
        .collect()
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records. A line starts a new record if all preceding quotes are balanced."""
    return (
        OrderedGroups.of(materialize(lines), "file", _LINE_ORDER_COLUMNS)
        .with_running(include_current=False, opened=("sum", f"int({_HAS_ODD_QUOTES})"))
        .with_running(record_no=("sum", "int(nvl(opened, 0) % 2 = 0)"))
        .rows()
        .groupBy("file", "record_no")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct(*_LINE_ORDER_COLUMNS, "line")))[
                    "line"
                ],
                "\n",
            )
        )
        .drop("record_no")
    )


def _strip_trailing_cr(column: str) -> str:
    return (
        rf"IF(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )
