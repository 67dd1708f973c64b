"""Join, union and filter helpers for DataFrames."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from thermoline.sources.files import get_source_bytes

Tables = Mapping[str, DataFrame]

MAX_LISTED_KEYS = 500


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, to an aggregate with one row per key.

    AQE splits a skewed partition only if both join inputs come from their own shuffles, and an aggregate is normally
    already partitioned by the key. Rebalancing it costs one shuffle of the small side, and exposes its size early
    enough to broadcast it when it is small.
    """
    return rows.join(aggregate_df.hint("rebalance"), key, how)


def join_without_sort(
    rows: DataFrame, lookup_df: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, to a much smaller file-backed table without buffering `rows`.

    Above the broadcast threshold, Spark would use a sort-merge join and sort all rows of a hot key in one task. With a
    shuffle hash join, each task holds only a hash table of its `lookup_df` partition and streams `rows` against it.
    """
    can_broadcast = get_source_bytes(lookup_df) <= _broadcast_limit(rows.sparkSession)
    return rows.join(
        lookup_df if can_broadcast else lookup_df.hint("shuffle_hash"), key, how
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null `key` appears in `keys_df`.

    Small key sets use an IN filter, so Parquet statistics can skip most of a sorted table. Larger sets use a semi join.
    """
    keys_df = keys_df.select(key).dropna().distinct()
    keys = [value for (value,) in keys_df.limit(MAX_LISTED_KEYS + 1).collect()]
    if len(keys) > MAX_LISTED_KEYS:
        return join_aggregate(rows, keys_df, key, "left_semi").select(*rows.columns)
    return rows.filter(F.col(key).isin(keys))


def join_null_safe(
    rows: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    how: str = "left_semi",
    condition: str = "true",
) -> DataFrame:
    """Join on null-safe equality of `key` and an additional SQL `condition`, keeping the key columns of `rows`."""
    key_aliases = {column: f"_other_{column}" for column in key}
    keys_match = " AND ".join(
        f"{column} <=> {alias}" for column, alias in key_aliases.items()
    )
    joined_df = rows.join(
        other_df.withColumnsRenamed(key_aliases),
        F.expr(f"{keys_match} AND ({condition})"),
        how,
    )
    return joined_df.drop(*key_aliases.values())


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals, such as counts and names, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def _broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.search(r"(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
