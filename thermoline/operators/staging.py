"""Bronze layer: project each raw table to its declared columns without filtering or cleaning rows."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, TimestampType

from thermoline.schemas import SCHEMAS, TIMESTAMP


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns required by the models."""


def stage_table(raw: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `table` in schema order and cast them to their declared types."""
    actual_types = {field.name: field.dataType for field in raw.schema}
    missing_columns = [
        name for name in SCHEMAS[table].names if name not in actual_types
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"Source {table} lacks the columns {', '.join(missing_columns)}."
        )
    return raw.selectExpr(
        *(
            _cast_to_declared_type(field, actual_types[field.name])
            for field in SCHEMAS[table]
        )
    )


def _cast_to_declared_type(field: StructField, actual_type: DataType) -> str:
    if actual_type == field.dataType:
        return field.name
    if field.dataType == TIMESTAMP and actual_type == TimestampType():
        # A plain cast would use the session time zone instead of UTC.
        return f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({field.name}) AS {field.name}"
    return f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
