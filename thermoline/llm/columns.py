"""Column expressions for the operators that run without Python on the executors."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from JSON. It is constant-folded once, which is far faster than one literal per value."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with `combine`, for example its prefix sums.

    Appending to an array copies it, so a plain fold would be quadratic. This doubles the stride on each pass instead.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), value)
            ).otherwise(value),
        )

    levels = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )
    return F.aggregate(levels, values, scan_step)
