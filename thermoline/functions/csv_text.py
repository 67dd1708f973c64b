"""Strict CSV parsing and validation. Arguments are column names or SQL expressions.

Spark's CSV parser and casts are permissive: they repair malformed quoting, trim whitespace and accept '2024-6-1' as
a date. Validation must reject such input, so the accepted formats are defined explicitly here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from thermoline.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, TIMESTAMP

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"

# Regex for the accepted format of each data type.
TYPE_PATTERNS = {
    BIGINT: "-?[0-9]++",
    DOUBLE: "-?[0-9]++([.][0-9]++)?",
    BOOLEAN: "(?i:true|false)",
    DATE: DATE_PATTERN,
    TIMESTAMP: f"{DATE_PATTERN} {HOUR_MINUTE_PATTERN}:[0-5][0-9]([.][0-9]{{1,6}})?",
}


def has_valid_quoting(line: str) -> Column:
    """Check that quotes only enclose whole fields and that embedded quotes are escaped by doubling."""
    return F.expr(
        rf"""NOT contains({line}, '"') OR {line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'"""
    )


def parse_csv_fields(line: str) -> Column:
    """Split a CSV record into an array of unquoted fields; null if its quoting is malformed."""
    raw_fields_sql = f"regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),', 1)"
    unquote_sql = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    simple_split = F.when(
        F.expr(f"""NOT contains({line}, '"')"""), F.expr(f"split({line}, ',')")
    )
    return simple_split.when(
        has_valid_quoting(line),
        F.expr(f"transform({raw_fields_sql}, field -> {unquote_sql})"),
    )


def is_valid_literal(
    text: str, data_type: DataType, pattern: str | None = None
) -> Column:
    """Check that `text` matches `pattern` (default from `TYPE_PATTERNS`) and casts to a valid, finite `data_type`."""
    cast_sql = f"try_cast({text} AS {data_type.simpleString()})"
    is_valid_value = (
        f"abs({cast_sql}) < double('Infinity')"
        if data_type == DOUBLE
        else f"{cast_sql} IS NOT NULL"
    )
    return F.expr(
        rf"({text} RLIKE r'\A(?:{pattern or TYPE_PATTERNS[data_type]})\z' AND {is_valid_value}) IS TRUE"
    )
