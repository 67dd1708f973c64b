"""Regression tests for the physical plan properties that determine performance on a cluster."""

import re

import pytest

from tests.support import get_executed_plan
from thermoline import Models, Sources
from thermoline.operators import drift, scoring
from thermoline.operators.check_suite import run_checks
from thermoline.plans.models import ROW_COUNT_SOURCES
from thermoline.plans.quality import MODEL_CHECKS
from thermoline.queries import catalog
from thermoline.sources.scratch import materialize


@pytest.fixture
def source(data_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return str(data_dir / "sf0.001")


def test_scoring_scans_and_shuffles_readings_once(spark, source):
    plan = get_executed_plan(
        scoring.device_leg_totals(Models.at(spark, source).intervals.rows())
    )
    downstream_plan, scan = re.split(r"FileScan parquet \[reading_id", plan)
    assert downstream_plan.count("Exchange") == 1
    assert "ingested_at" not in plan
    assert "PushedFilters: [IsNotNull(leg_id)]" in scan.splitlines()[0]


def test_skewed_legs_add_no_scan_or_shuffle_for_other_readings(
    spark, awkward, at_scale, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    intervals = Models.at(spark, awkward).intervals
    assert intervals.hot and None not in intervals.hot.values
    plan = get_executed_plan(intervals.rows())
    assert plan.count("/sensor_readings.parquet") == 1
    assert plan.split("/sensor_readings.parquet")[0].count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    ["flag_readings", "reading_intervals", "range_deviation", "reading_disposition"],
)
def test_drift_flag_join_does_not_repeat_dedup_or_shuffle(
    spark, data_dir, monkeypatch, name
):
    plans = []
    monkeypatch.setattr(
        drift,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    join_plan = get_executed_plan(catalog()[name](spark, str(data_dir / "sf0.001")))
    assert "Exchange hashpartitioning" not in join_plan
    assert "".join([*plans, join_plan]).count("Window [lag(reading_ts") == 1


def test_silver_checks_shuffle_each_reading_id_once(spark, source):
    silver_checks = [
        check
        for check in MODEL_CHECKS
        if check.column == "reading_id" and check.name == "unique"
    ]
    report_df = run_checks(
        silver_checks,
        {"flag_readings": Sources(spark, source)["sensor_readings"]},
        ROW_COUNT_SOURCES,
    )
    assert report_df.count() == 3 and "stack(1," in get_executed_plan(report_df)


def test_worst_legs_per_route_applies_group_limit_before_shuffle(spark, source):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(catalog()["worst_legs_per_route"](spark, source)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "flag_readings",
        "dim_date",
        "device_double_booking",
        "reconcile_star",
        "lane_tradeoff_frontier",
    ],
)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(
    spark, source, name
):
    assert not re.search(
        "Cartesian|Broadcast|Python|Arrow",
        get_executed_plan(catalog()[name](spark, source)),
    )
