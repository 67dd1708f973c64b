"""Skew handling: detect groups that are too large for one task and split them into contiguous slices.

Detection and splitting rely on sampling, which affects only how the work is partitioned, never the results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.functions.times import EPOCH, elapsed
from thermoline.schemas import TIMESTAMP
from thermoline.sources.scratch import materialize

# A group above this row count is hot if it also exceeds either this share of all rows (by default 1 / task count)
# or the per-task row limit.
HOT_ROWS_SETTING = "spark.thermoline.hotGroup.minRows"
HOT_SHARE_SETTING = "spark.thermoline.hotGroup.minShare"
_DEFAULT_HOT_ROWS = 100_000
# Limit on the average rows sorted per task. Larger inputs get more tasks, regardless of the session's partition count.
TASK_ROWS_SETTING = "spark.thermoline.task.maxRows"
_DEFAULT_TASK_ROWS = 400_000
_INITIAL_TASKS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_SAMPLED_ROWS_OF_SMALLEST_HOT_GROUP = 200
_SAMPLED_ROWS_PER_SLICE = 50
# Slices are hash-partitioned, so several per task are needed to balance the load.
_SLICES_PER_TASK = 12
# At this cap the slices get larger instead, which bounds the sample used to compute their boundaries.
_MAX_SLICES = 50_000
_MIN_ROWS_PER_TASK = 30_000
# Sentinel in epoch seconds that sorts null timestamps first.
_BEFORE_ALL_TIMES = -1e15

SLICE = "_slice"


def estimate_skew_and_tasks(df: DataFrame, key: str) -> tuple[HotGroups | None, int]:
    """Return the hot groups, if any, and a task count that suits the data volume and keeps per-task sorts small.

    A hot group either fills a task or exceeds the minimum share, so the rows collected to the driver are bounded by
    the task count or by 1 / share.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))
    default_tasks = int(
        conf.get(_INITIAL_TASKS_SETTING, None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    min_share = float(conf.get(HOT_SHARE_SETTING, None) or 1 / default_tasks)
    fraction = min(1.0, _SAMPLED_ROWS_OF_SMALLEST_HOT_GROUP / min_rows)
    max_task_rows = int(conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    group_sizes = (
        df.select(key)
        .sample(fraction, seed=0)
        .rollup(key)
        .agg(
            F.expr(f"count(*) / {fraction}D AS _size"),
            F.expr("grouping_id() = 1 AS _is_total"),
        )
        .filter(f"_size > {min_rows} OR _is_total")
        .orderBy(F.desc("_size"))
    )
    collect_limit = math.ceil(1 / min_share) + 1
    largest_groups = group_sizes.limit(collect_limit).collect()
    total_rows = sum(size for _, size, is_total in largest_groups if is_total)
    hot_threshold = max(min_rows, min(total_rows * min_share, max_task_rows))
    if (
        len(largest_groups) == collect_limit
        and largest_groups[-1]["_size"] > hot_threshold
    ):
        largest_groups = group_sizes.limit(
            math.ceil(total_rows / hot_threshold) + 1
        ).collect()
    hot_sizes = {
        value: size
        for value, size, is_total in largest_groups
        if size > hot_threshold and not is_total
    }
    n_hot_rows = sum(hot_sizes.values())
    n_slices = min(
        _MAX_SLICES, math.ceil(_SLICES_PER_TASK * n_hot_rows / hot_threshold)
    )
    hot_groups = (
        HotGroups(key, frozenset(hot_sizes), n_hot_rows, n_slices)
        if hot_sizes
        else None
    )
    required_tasks = math.ceil(total_rows / max_task_rows)
    preferred_tasks = min(default_tasks, math.ceil(total_rows / _MIN_ROWS_PER_TASK))
    # Use at least two partitions, because Spark would reshuffle a single partition for a join.
    return hot_groups, max(2, required_tasks, preferred_tasks)


@dataclass(frozen=True)
class HotGroups:
    """The hot `values` of the `key` column, with their estimated row count and required number of slices."""

    key: str
    values: frozenset
    n_rows: float
    n_slices: int

    @property
    def is_hot(self) -> Column:
        key = F.col(self.key)
        return F.when(key.isNull(), None in self.values).otherwise(
            key.isin(list(self.values - {None}))
        )

    def sliced(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the hot groups' rows with a `SLICE` column that is non-decreasing in `order_by` order.

        The rows are materialized first, so `df` is read only once even if slicing takes several passes.
        """
        hot_df = materialize(df.filter(self.is_hot))
        sliced_df = (
            self._sliced_by_time(hot_df, order_by[0])
            if df.schema[order_by[0]].dataType == TIMESTAMP
            else None
        )
        return (
            self._sliced_by_range(hot_df, order_by) if sliced_df is None else sliced_df
        )

    def _sliced_by_time(self, df: DataFrame, ts_col: str) -> DataFrame | None:
        """Assign slices using sampled timestamp quantiles, without a shuffle.

        Return None if the sample is empty or too many rows share a timestamp, since those rows cannot be split.
        """
        epoch_df = df.withColumn(
            "_second",
            F.coalesce(elapsed("1 SECOND", EPOCH, ts_col), F.lit(_BEFORE_ALL_TIMES)),
        )
        probabilities = [i / self.n_slices for i in range(self.n_slices)]
        sample_df = epoch_df.sample(
            min(1.0, _SAMPLED_ROWS_PER_SLICE * self.n_slices / self.n_rows), seed=0
        )
        boundaries = Counter(
            sample_df.approxQuantile(
                "_second", probabilities, relativeError=0.1 / self.n_slices
            )
        )
        if not boundaries or max(boundaries.values()) > _SLICES_PER_TASK:
            return None
        bucketizer = Bucketizer(
            splits=[-math.inf, *sorted(boundaries), math.inf],
            inputCol="_second",
            outputCol=SLICE,
        )
        return (
            bucketizer.transform(epoch_df)
            .withColumn(SLICE, F.expr(f"int({SLICE})"))
            .drop("_second")
        )

    def _sliced_by_range(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Assign slices by range partitioning. The bounds are nondeterministic, so the result is materialized."""
        # Exact duplicates match on every column, so use the file path and row index to spread them across partitions.
        return materialize(
            df.withColumn(
                "_origin", F.xxhash64("_metadata.file_path", "_metadata.row_index")
            )
            .repartitionByRange(self.n_slices, self.key, *order_by, "_origin")
            .drop("_origin")
            .withColumn(SLICE, F.spark_partition_id())
        )
