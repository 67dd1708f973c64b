"""Aggregations over the nullable risk flag. Unscoreable legs (null flag) count as neither at risk nor safe."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VERDICT_COUNTS = ("legs", "at_risk_legs", "unscoreable_legs")


def verdict_count_aggs() -> list[Column]:
    """Return the aggregate expressions that compute `VERDICT_COUNTS` over fact rows."""
    return [
        F.expr("count(*) AS legs"),
        F.expr("count_if(spoilage_risk_flag) AS at_risk_legs"),
        F.expr("count_if(spoilage_risk_flag IS NULL) AS unscoreable_legs"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return sum expressions that roll up pre-aggregated columns, keeping their names."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def risk_rate() -> Column:
    """Return the fraction of scoreable legs that are at risk; null if no legs are scoreable."""
    return F.expr("try_divide(at_risk_legs, legs - unscoreable_legs) AS risk_rate")
