"""Test that validated builds avoid redundant shuffles and copies of the readings and prune unused columns."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    at,
    get_executed_plan,
    frame,
    leg,
    reading,
    record,
    collect_rows,
    write_source,
)
from thermoline import Sources, TableStore
from thermoline.operators import drift
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.quarantine import with_quarantine_reason
from thermoline.plans import build, daily, landing, models
from thermoline.plans.quality import RAW_CHECKS
from thermoline.sources.scratch import materialize


@pytest.fixture
def sorted_readings(monkeypatch):
    """Capture each readings DataFrame that is shuffled for a window operation."""
    shuffled_dfs = []
    original_spread = OrderedGroups.spread

    def spread_spy(groups):
        if not groups.is_spread and "reading_id" in groups.frame.columns:
            shuffled_dfs.append(groups.rows())
        return original_spread(groups)

    monkeypatch.setattr(OrderedGroups, "spread", spread_spy)
    return shuffled_dfs


def test_quarantine_sorts_only_rows_with_duplicate_keys(
    spark, tmp_path, sorted_readings
):
    records = [reading(f"M{i}", "L1", "D1", at(i)) for i in range(50)]
    records += [reading("M0", "L2", "D1", at()), reading("lost", "L2", "D1", at())]
    records += [reading(None, "L1", "D1", at())] * 2
    readings_df = Sources(spark, write_source(tmp_path, {"sensor_readings": records}))[
        "sensor_readings"
    ]
    checks = [check for check in RAW_CHECKS if check.table == "sensor_readings"]
    checked_df = with_quarantine_reason(
        readings_df,
        checks,
        {"shipment_legs": frame(spark, "shipment_legs", [leg("L1")])},
    )
    expected = [(f"M{i}", "L1", None) for i in range(50)] + [
        (None, "L1", "missing_value")
    ] * 2
    expected += [("M0", "L2", "repeated_key"), ("lost", "L2", "no_parent")]
    assert_same_rows(
        collect_rows(checked_df.select("reading_id", "leg_id", "reason")), expected
    )
    assert [df.count() for df in sorted_readings] == [2]
    assert (
        len(re.findall("Exchange hashpartitioning", get_executed_plan(checked_df))) == 1
    )


def test_gated_build_shuffles_readings_by_leg_once(
    spark, clean, tmp_path, sorted_readings
):
    assert build.publish_if_clean(spark, clean, str(tmp_path)).failed_checks == 0
    assert (
        TableStore(spark, str(tmp_path / "audit")).read(build.CHECK_RESULTS).count()
        == 69
    )
    assert len(sorted_readings) == 1


def test_daily_run_stores_all_columns_but_prunes_before_sorting(
    spark, clean, tmp_path, sorted_readings
):
    daily.run_daily_batch(
        spark, clean, frame(spark, "landing_lines", []), str(tmp_path)
    )
    assert ["ingested_at" in df.columns for df in sorted_readings] == [False, False]
    stored_df = TableStore(spark, str(tmp_path)).read("sensor_readings")
    assert_same_rows(
        collect_rows(stored_df), collect_rows(Sources(spark, clean)["sensor_readings"])
    )


@pytest.mark.parametrize(
    "chosen", [None, "snappy"], ids=["by default", "as the session says"]
)
def test_stored_tables_use_zstd_unless_codec_is_configured(
    spark, tmp_path, configure, chosen
):
    if chosen:
        configure({"spark.sql.parquet.compression.codec": chosen})
    stored_df = TableStore(spark, str(tmp_path)).replace("numbers", spark.range(10))
    assert {path.split(".")[-2] for path in stored_df.inputFiles()} == {
        chosen or "zstd"
    }


def test_build_computes_device_drift_once(spark, clean, tmp_path, monkeypatch):
    plans = []
    for module in (build, drift, models):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: plans.append(get_executed_plan(df)) or materialize(df),
        )
    results_df = build.rebuild(
        TableStore(spark, str(tmp_path)), Sources(spark, clean).verified()
    )
    assert results_df.filter("passed").count() == 69
    assert "".join(plans).count("Exchange hashpartitioning(device_id") == 1


def test_merge_writes_readings_without_intermediate_materialization(
    spark, clean, tmp_path, monkeypatch
):
    materialized_rows = []
    store = TableStore(spark, str(tmp_path))
    monkeypatch.setattr(
        landing,
        "materialize",
        lambda df: materialized_rows.extend(collect_rows(df)) or materialize(df),
    )
    store.replace("sensor_readings", Sources(spark, clean)["sensor_readings"])
    lines = [
        record(
            "landing_lines",
            line_no,
            "sensor_readings",
            "monday",
            line_no,
            f"{reading_id},L1,D1,{at(15)},,{line_no},C",
        )
        for line_no, reading_id in enumerate(["M1", "M3", "M3"], 1)
    ]
    report_df = landing.merge_batch(
        store, frame(spark, "landing_lines", lines), ["sensor_readings"]
    )
    assert_same_rows(
        collect_rows(report_df.drop("source_table")),
        [("M1", 1, 1, "unchanged"), ("M3", 3, 2, "inserted")],
    )
    stored_df = store.read("sensor_readings").select("reading_id", "temperature_value")
    assert_same_rows(collect_rows(stored_df), [("M1", 5.0), ("M2", 50.0), ("M3", 3.0)])
    assert materialized_rows == [("M1", True)]
