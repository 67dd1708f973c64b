"""End-to-end CLI tests, from CSV ingestion to the dashboard."""

import pytest

from tests.support import at
from thermoline import TableStore
from thermoline.cli import main
from thermoline.plans.models import FACT


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


def count_at_risk_legs(spark, store_path):
    return (
        TableStore(spark, str(store_path))
        .read(FACT)
        .filter("spoilage_risk_flag")
        .count()
    )


def test_dirty_csv_pipeline_builds_dashboard_after_quarantine(
    spark, run, data_dir, tmp_path
):
    csv, raw, valid, warehouse, reports = (
        tmp_path / name for name in ("csv", "raw", "kept", "warehouse", "reports")
    )
    assert run("export", data_dir / "sf0.001", csv) == 0
    assert run("ingest", csv, raw) == 0
    assert run("check", raw, "--base", "pr_9") == 1
    assert run("quarantine", raw, valid) == 0
    assert run("publish", valid, warehouse) == 0
    assert run("dashboard", warehouse / "gold", reports) == 0
    assert TableStore(spark, str(reports)).read("risk_overview").count() > 0


def test_sql_command_queries_build_from_new_session(
    spark, run, clean, tmp_path, capsys
):
    target_args = ["--target", "staging", "--base", "team"]
    assert run("build", clean, tmp_path, *target_args) == 0
    statement = """SELECT reading_id FROM team_silver_flag_readings JOIN team_gold_shipment_conditions USING (leg_id)
                   WHERE spoilage_risk_flag"""
    assert (
        main(["sql", clean, str(tmp_path), statement, *target_args], spark.newSession())
        == 0
    )
    assert " M2|" in capsys.readouterr().out
    session = spark.newSession()
    export_sql = "SELECT id FROM range(500) JOIN team_gold_dim_carrier"
    assert (
        main(
            [
                "sql",
                clean,
                str(tmp_path),
                export_sql,
                *target_args,
                "--output",
                str(tmp_path / "all"),
            ],
            session,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "all")).count() == 500
    assert not session.catalog.tableExists("team_silver_flag_readings")


def test_daily_command_reads_landing_directory(spark, run, clean, tmp_path, capsys):
    (tmp_path / "landing" / "monday").mkdir(parents=True)
    (tmp_path / "landing" / "monday" / "sensor_readings.csv").write_text(
        f"M3,L1,D1,{at(15)},,9.5,C\n"
    )
    assert (
        run("daily", clean, tmp_path / "daily", "--landing", tmp_path / "landing") == 0
    )
    assert "new_risk" in capsys.readouterr().out
    assert count_at_risk_legs(spark, tmp_path / "daily") == 2


def test_refresh_command_applies_threshold_option(spark, run, clean, tmp_path):
    assert run("refresh", clean, tmp_path, "--threshold-minutes", 60) == 0
    assert count_at_risk_legs(spark, tmp_path) == 0


def test_stream_command_processes_available_data(spark, run, clean, tmp_path):
    assert run("stream", clean, tmp_path, "shipment_conditions") == 0
    assert count_at_risk_legs(spark, tmp_path) == 1


def test_query_command_writes_full_result(spark, run, clean, tmp_path):
    assert run("query", clean, "profile_volumes", "--output", tmp_path / "volumes") == 0
    assert spark.read.parquet(str(tmp_path / "volumes")).count() == 7
