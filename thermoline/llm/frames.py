"""DataFrame utilities that keep partitions balanced when keys are skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoline.llm.arrays import SLICE_BYTES
from thermoline.operators.relational import create_literal_df
from thermoline.sources.scratch import materialize

MAX_HOT_KEYS = 10_000
MIN_SLICE_ROWS = 32

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory so that the result survives executor loss.

    The upstream shuffle files are no longer needed, so they are cleaned up unless the session config disables this.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_SETTING)


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name conflicts, replacing null text with an empty string."""
    return documents_df.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size to `SLICE_BYTES`, unless it is already configured.

    The JVM and the Python worker each hold several copies of a batch and retain that memory, so at the default batch
    size these buffers dominate memory usage.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    return df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed bucket from 0 to `num_buckets` - 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def salted_join_groups(
    df: DataFrame,
    groups_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column | str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner-join `df` to `groups_df`, salting hot keys to reduce skew.

    `groups_df` should be materialized and have one row per key, with the key's row count in `n_rows`. If it lacks
    that column, pass the per-key counts as `sizes`.

    Rows with a hot key are salted by a hash of `spread_by`, and the matching group row is replicated for each salt.
    Only the hot keys are broadcast. There are at most `MAX_HOT_KEYS`, so any key beyond that limit accounts for less
    than 1 / `MAX_HOT_KEYS` of the rows.
    """
    join_keys = list(join_keys)
    sizes = groups_df if sizes is None else sizes
    num_salts = F.least(
        F.ceil(F.col("n_rows") / MIN_SLICE_ROWS),
        F.lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    largest_df = (
        sizes.filter(F.col("n_rows") > MIN_SLICE_ROWS)
        .orderBy(F.desc("n_rows"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys_df = F.broadcast(largest_df.select(*join_keys, num_salts.alias("_slices")))
    num_salts = F.coalesce("_slices", F.lit(1))
    salted_df = df.join(hot_keys_df, join_keys, "left").withColumn(
        "_slice", hash_bucket(num_salts, spread_by)
    )
    replicated_df = groups_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_slices")
        .join(replicated_df.drop("_slices"), [*join_keys, "_slice"])
        .drop("_slice")
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a global running total, ordered by `order_by`, for each output column name and expression in `totals`.

    Rows that tie on `order_by` get the same total, which includes all of them. The data is range-partitioned, and each
    partition adds the sum of the preceding partitions to its local total, so only one row per partition is collected.
    """
    spark = df.sparkSession
    partitioned_df = store(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    prefix_sums, offsets = dict.fromkeys(totals, 0), []
    for partition_sums in sorted(sums_df.collect()):
        offsets.append((partition_sums["_range"], *prefix_sums.values()))
        prefix_sums = {
            name: total + partition_sums[name] for name, total in prefix_sums.items()
        }
    window = Window.partitionBy("_range").orderBy(*order_by)
    with_offsets_df = partitioned_df.join(
        F.broadcast(create_literal_df(spark, offsets, sums_df.schema.toDDL())), "_range"
    )
    running_totals = {
        name: F.col(name) + F.sum(value).over(window) for name, value in totals.items()
    }
    return with_offsets_df.withColumns(running_totals).drop("_range")


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `key`, so the result is deterministic regardless of partitioning."""
    sample_hash = hash_bucket(1 << 62, key, F.lit(seed))
    # Pre-filter to keep the merge of per-partition top-k rows small, regardless of the number of partitions.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(sample_hash < int(fraction * (1 << 62)))
        .orderBy(sample_hash, *df.columns)
        .limit(max_rows)
    )
