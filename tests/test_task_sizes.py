"""Tests that the task count scales with the input, keeping the rows sorted per task bounded."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    at,
    build_valid_tables,
    get_executed_plan,
    leg,
    reading,
    collect_rows,
    write_source,
)
from thermoline.operators import excursions, profiling
from thermoline.operators.drift import flag_drifted
from thermoline.operators.hot_groups import (
    HOT_ROWS_SETTING,
    HOT_SHARE_SETTING,
    estimate_skew_and_tasks,
)
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.plans.models import Models
from thermoline.queries import catalog, load_sql_definition
from thermoline.sources.scratch import materialize

TASK_ROWS = 100
QUERIES = [
    "check_reading_spacing",
    "excursion_episodes",
    "stream_spoilage_alerts",
    "reading_intervals",
    "profile_dropouts",
]


@pytest.fixture(scope="module")
def many_legs(tmp_path_factory):
    """200 legs that alternate between too cold and too warm, each with six readings including one near-duplicate."""
    minutes_and_values = [
        (0, 0.0),
        (0.5, 0.0),
        (10, 10.0),
        (20, 0.0),
        (30, 10.0),
        (50, 5.0),
    ]
    readings = [
        reading(f"M{i}-{minutes}", f"L{i}", "D1", at(minutes), value)
        for i in range(200)
        for minutes, value in minutes_and_values
    ]
    tables = {
        "shipment_legs": [leg(f"L{i}") for i in range(200)],
        "sensor_readings": readings,
    }
    return write_source(
        tmp_path_factory.mktemp("many_legs"), build_valid_tables() | tables
    )


@pytest.fixture(scope="module")
def long_leg(tmp_path_factory):
    """One leg with 500 readings (less than half of the total) and 120 legs with five readings each."""
    readings = [
        reading(
            f"M{i}-{step}", f"L{i}", f"D{i}", at(2 * step), (0.0, 10.0, 5.0)[step % 3]
        )
        for i in range(121)
        for step in range(5 if i else 500)
    ]
    tables = {
        "shipment_legs": [leg(f"L{i}") for i in range(121)],
        "sensor_readings": readings,
    }
    return write_source(
        tmp_path_factory.mktemp("long_leg"), build_valid_tables() | tables
    )


def test_task_count_scales_with_rows_beyond_shuffle_partitions(spark):
    task_counts = [
        estimate_skew_and_tasks(
            spark.range(num_rows).selectExpr("id div 20 AS key"), "key"
        )[1]
        for num_rows in (8_000_000, 40_000_000)
    ]
    assert task_counts == pytest.approx([20, 100], abs=2)


@pytest.mark.parametrize("name", QUERIES)
def test_rows_sorted_per_task_are_bounded(
    spark, many_legs, configure, monkeypatch, name
):
    configure(
        {
            "spark.thermoline.task.maxRows": str(TASK_ROWS),
            HOT_ROWS_SETTING: str(TASK_ROWS),
        }
    )
    partition_sizes = []
    original_spread = OrderedGroups.spread

    def spread_spy(groups):
        repartitioned = original_spread(groups)
        if not groups.is_spread:
            partition_sizes.extend(
                size
                for _, size in collect_rows(
                    repartitioned.frame.groupBy(F.spark_partition_id()).count()
                )
            )
        return repartitioned

    monkeypatch.setattr(OrderedGroups, "spread", spread_spy)
    assert_matches_sql(
        catalog()[name](spark, many_legs), many_legs, load_sql_definition(name)
    )
    assert sum(partition_sizes) >= 1200 and max(partition_sizes) <= 2 * TASK_ROWS


def test_groups_over_task_row_limit_are_hot_regardless_of_share(spark, configure):
    configure(
        {
            "spark.thermoline.task.maxRows": str(TASK_ROWS),
            HOT_ROWS_SETTING: str(TASK_ROWS),
        }
    )
    df = spark.range(10_000).selectExpr("IF(id < 6000, id % 30, id) AS key")
    assert estimate_skew_and_tasks(df, "key")[0].values == set(range(30))


@pytest.mark.parametrize(
    "name",
    [
        "excursion_episodes",
        "stream_spoilage_alerts",
        "reading_intervals",
        "profile_dropouts",
    ],
)
def test_splits_leg_over_task_row_limit(spark, long_leg, configure, monkeypatch, name):
    configure(
        {
            "spark.thermoline.task.maxRows": str(TASK_ROWS),
            HOT_ROWS_SETTING: "10",
            HOT_SHARE_SETTING: "0.5",
        }
    )
    partition_sizes = []
    original_spread = OrderedGroups.spread

    def spread_spy(groups):
        repartitioned = original_spread(groups)
        if not groups.is_spread:
            for df in (
                (repartitioned.frame, repartitioned.sliced)
                if repartitioned.hot
                else (repartitioned.frame,)
            ):
                partition_sizes.extend(
                    size
                    for _, size in collect_rows(
                        df.groupBy(F.spark_partition_id()).count()
                    )
                )
        return repartitioned

    monkeypatch.setattr(OrderedGroups, "spread", spread_spy)
    assert_matches_sql(
        catalog()[name](spark, long_leg), long_leg, load_sql_definition(name)
    )
    assert sum(partition_sizes) >= 1100 and max(partition_sizes) <= 2 * TASK_ROWS


@pytest.mark.parametrize("name", ["stream_spoilage_alerts", "excursion_episodes"])
def test_readings_are_not_sorted_again_after_joining_legs(
    spark, many_legs, monkeypatch, name
):
    plans = []
    monkeypatch.setattr(
        excursions,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    assert_matches_sql(
        catalog()[name](spark, many_legs), many_legs, load_sql_definition(name)
    )
    assert [len(re.findall(r"Sort \[.*reading_ts", plan)) for plan in plans] == [2]


@pytest.mark.parametrize(
    ("limit", "join"),
    [
        ("-1", "ShuffledHashJoin"),
        ("1k", "ShuffledHashJoin"),
        ("1MB", "BroadcastHashJoin"),
    ],
)
def test_flag_drifted_joins_skewed_readings_without_sorting(
    spark, configure, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    readings_df = spark.range(3000).selectExpr(
        "id", "IF(id = 0, NULL, 'D' || least(id, 1000)) AS device_id"
    )
    drift_flags_df = spark.range(10, 2000).selectExpr(
        "'D' || id AS device_id", "id % 2 = 0 AS is_drift_flagged"
    )
    flagged_df = flag_drifted(readings_df, drift_flags_df).select(
        "id", "is_drift_flagged"
    )
    plan = get_executed_plan(flagged_df)
    assert join in plan and "Sort" not in plan
    assert sorted(collect_rows(flagged_df)) == [
        (i, i >= 10 and min(i, 1000) % 2 == 0) for i in range(3000)
    ]


def test_legs_without_readings_are_distributed_across_partitions(
    spark, clean, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    start = F.expr(f"TIMESTAMP_NTZ '{at(0)}' AS leg_start_ts")
    end = F.expr(f"TIMESTAMP_NTZ '{at(60)}' AS leg_end_ts")
    legs_df = spark.range(8000).select(F.expr("'L' || id AS leg_id"), start, end)
    dropouts_df = profiling.profile_dropouts(Models.at(spark, clean).deduped, legs_df)
    partition_stats = collect_rows(
        dropouts_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum("missing_readings")
        )
    )
    assert sum(missing for _, _, missing in partition_stats) == 5 * 8000 - 2
    assert max(size for _, size, _ in partition_stats) <= 1500
