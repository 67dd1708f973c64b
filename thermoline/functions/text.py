"""String normalisation and SQL escaping helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_upper(text: str) -> Column:
    """Trim spaces and uppercase ASCII letters only, so that non-ASCII characters never map to ASCII letters."""
    return F.translate(F.expr(f"trim({text})"), ascii_lowercase, ascii_uppercase)


def trimmed_lower(text: str) -> Column:
    """Trim spaces and lowercase ASCII letters only. See `trimmed_upper`."""
    return F.translate(F.expr(f"trim({text})"), ascii_uppercase, ascii_lowercase)


def sql_string(value: str | None) -> str:
    """Quote and escape a Python string as a Spark SQL literal."""
    if value is None:
        return "string(NULL)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
