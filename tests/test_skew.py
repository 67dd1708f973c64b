"""Tests that skewed groups are split into slices without changing the results."""

import random
from itertools import accumulate, groupby

import pytest

from tests.support import (
    assert_same_rows,
    at,
    get_executed_plan,
    reading,
    collect_rows,
    write_source,
)
from thermoline import Sources
from thermoline.operators.hot_groups import SLICE
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.relational import join_aggregate

HOT_ROWS = 400
SKEW_CASES = {
    "one leg": lambda i: reading(f"H{i}", "hot", f"D{i % 3}", at(seconds=i * 7 % 500)),
    "no leg": lambda i: reading(f"H{i}", None, f"D{i % 50}", at(i) if i % 40 else None),
    "one instant": lambda i: reading(f"H{i}", "hot", None, at()),
    "no time": lambda i: reading(f"H{i}", "hot", "D1", None if i % 10 else at(i)),
    "exact copies": lambda i: reading("H", "hot", "D1", at()),
}


@pytest.fixture(params=SKEW_CASES)
def flooded(request, spark, tmp_path):
    """Skewed readings, with a third of the rows in a single group."""
    records = [SKEW_CASES[request.param](i) for i in range(HOT_ROWS)]
    records += [
        reading(f"R{i}", f"L{i % 100}", f"D{i % 3}", at(i % 7))
        for i in range(2 * HOT_ROWS)
    ]
    random.Random(0).shuffle(records)
    readings_df = Sources(
        spark, write_source(tmp_path, {"sensor_readings": records}, files=8)
    )["sensor_readings"]
    return readings_df.select("leg_id", "device_id", "reading_ts", "reading_id")


def reference_window_results(rows):
    """Yield each row with its previous ID, next timestamp and row number, partitioned by leg and device."""
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value or "") for value in row]
    )
    for _, members in groupby(sorted_rows, key=lambda row: row[:2]):
        group = list(members)
        previous_ids = [None] + [row[3] for row in group]
        next_times = [row[2] for row in group[1:]] + [None]
        for row, *window_values in zip(
            group, previous_ids, next_times, accumulate([1] * len(group))
        ):
            yield *row, *window_values


def test_splitting_hot_group_preserves_window_results(flooded, at_scale, configure):
    configure({"spark.sql.files.minPartitionNum": "8"})
    groups = OrderedGroups.of(flooded, "leg_id", ["reading_ts", "reading_id"])
    assert (
        max(
            size
            for *_, size in collect_rows(groups.sliced.groupBy("leg_id", SLICE).count())
        )
        <= HOT_ROWS / 4
    )

    partition_cols = ["device_id"]
    result = groups.with_previous("reading_id", "prev_id", partition_cols).with_next(
        "reading_ts", "next_ts", partition_cols
    )
    assert_same_rows(
        collect_rows(result.with_running(partition_cols, place=("sum", "1")).rows()),
        reference_window_results(collect_rows(flooded)),
    )


def test_splits_exact_duplicates_from_single_file(spark, tmp_path, at_scale):
    source = write_source(
        tmp_path, {"sensor_readings": [SKEW_CASES["exact copies"](0)] * HOT_ROWS}
    )
    groups = OrderedGroups.of(
        Sources(spark, source)["sensor_readings"],
        "leg_id",
        ["reading_ts", "reading_id"],
    )
    assert (
        max(size for _, size in collect_rows(groups.sliced.groupBy(SLICE).count()))
        <= HOT_ROWS / 4
    )


def test_group_is_hot_only_above_share_threshold(spark):
    df = spark.range(3_000_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 10) AS skewed", "id % 10 AS even"
    )
    assert OrderedGroups.of(df, "skewed", ["even"]).hot.values == {-1}
    assert OrderedGroups.of(df, "even", ["skewed"]).hot is None


def test_join_aggregate_uses_skew_join_for_hot_key(spark, at_scale, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    joined_df = (
        join_aggregate(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .max("id", "count")
    )
    assert "skew=true" in get_executed_plan(joined_df)
