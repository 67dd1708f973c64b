"""Arithmetic on TIMESTAMP_NTZ values in UTC. Arguments are column names or SQL expressions.

`timestamp_diff`, `date_trunc` and `unix_micros` depend on the session time zone and give wrong results around DST
transitions. Subtracting two TIMESTAMP_NTZ values is independent of the time zone, so these helpers build on that.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECONDS_PER_HOUR = 3_600_000_000
MICROSECONDS_PER_DAY = 24 * MICROSECONDS_PER_HOUR
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def elapsed(interval: str, start: str, end: str) -> Column:
    """Count whole intervals, such as '1 MINUTE' or '15 MINUTES', from `start` to `end`, truncating toward zero."""
    return F.expr(f"(({end}) - ({start})) div INTERVAL {interval}")


def clock_hour(timestamp: str) -> Column:
    """Truncate `timestamp` to the hour."""
    return F.expr(
        f"CAST(to_date({timestamp}) AS TIMESTAMP_NTZ) + INTERVAL 1 HOUR * hour({timestamp})"
    )


def from_epoch_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1970 to 9999."""
    return F.expr(
        f"IF(({millis}) BETWEEN 0 AND {_MAX_EPOCH_MILLIS}, {EPOCH} + INTERVAL 1 MILLISECOND * ({millis}), NULL)"
    )


def explode_periods(day: str) -> Column:
    """Explode a date into three `grain, period_start` rows: day, week (starting Monday) and month."""
    return F.expr(
        f"stack(3, 'day', {day}, 'week', trunc({day}, 'week'), 'month', trunc({day}, 'month')) AS (grain, period_start)"
    )


def arrived_before(cutoff: date) -> Column:
    """Check whether a row was ingested before the start of `cutoff`; true if `ingested_at` is null."""
    return F.expr(f"ingested_at IS NULL OR ingested_at < TIMESTAMP_NTZ '{cutoff}'")
