"""Test build outputs after successful runs, failed checks and interrupted jobs."""

from functools import partial

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    build_valid_tables,
    frame,
    record,
    collect_rows,
    write_source,
)
from thermoline import Rules, Sources, TableStore
from thermoline.operators.staging import MissingColumnsError
from thermoline.plans import build, daily
from thermoline.plans.build import CHECK_RESULTS, Target, get_layer_store
from thermoline.plans.dashboard import refresh_dashboard
from thermoline.plans.models import FACT
from thermoline.plans.quarantine import quarantine, quarantine_table_name
from thermoline.queries import catalog, load_sql_definition


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_):
    raise SimulatedJobFailure


def get_view_names(spark):
    return {row.viewName for row in spark.sql("SHOW VIEWS").collect()}


@pytest.fixture
def dirty(tmp_path):
    """Write the valid tables without shipment legs, leaving the readings and events orphaned."""
    return write_source(
        tmp_path / "dirty", build_valid_tables() | {"shipment_legs": []}
    )


def test_namespaces():
    assert Target().namespace(" gold ") == "gold"
    assert Target("ci", "pr_1").namespace("gold") == "pr_1_gold"
    assert Target("ci", "pr_1").namespace() == "pr_1"
    with pytest.raises(ValueError):
        Target("ci", "../gold")


def test_rebuild_overwrites_previous_build(spark, clean, tmp_path):
    at_risk_sql = (
        "SELECT count(*), count_if(spoilage_risk_flag) FROM gold_shipment_conditions"
    )
    assert build.build_star_schema(spark, clean, str(tmp_path)).failed_checks == 0
    assert collect_rows(spark.sql(at_risk_sql)) == [(2, 1)]
    build.build_star_schema(
        spark, clean, str(tmp_path), rules=Rules(risk_threshold_minutes=60)
    )
    assert collect_rows(spark.sql(at_risk_sql)) == [(2, 0)]
    assert (
        spark.sql(
            "SELECT * FROM silver_flag_readings JOIN bronze_shipment_legs USING (leg_id)"
        ).count()
        == 2
    )
    assert [path.name for path in tmp_path.iterdir()] == ["gold"]


def test_build_rejects_source_with_missing_column(spark, clean, tmp_path):
    for name, df in Sources(spark, clean).items():
        df.drop("ship_date").write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(MissingColumnsError, match="ship_date"):
        build.build_star_schema(spark, str(tmp_path), str(tmp_path / "warehouse"))
    with pytest.raises(MissingColumnsError, match="ship_date"):
        catalog()["risk_distribution"](spark, str(tmp_path))


def test_opening_source_preserves_caller_session_config(spark, clean):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    Sources(session, clean)
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"


def test_catalog_tables_point_to_latest_build_per_target(
    spark, clean, awkward, tmp_path
):
    publish = partial(catalog()["publish_catalog"], spark, destination=str(tmp_path))
    publish(clean, target="staging", base="team")
    publish(clean)
    metadata_df = publish(awkward)
    other_session = spark.newSession()
    assert_matches_sql(
        other_session.table("gold.shipment_conditions"),
        awkward,
        load_sql_definition(FACT),
    )
    assert other_session.table("team_gold.shipment_conditions").count() == 2
    assert metadata_df.count() == 41
    min_temp_metadata_df = metadata_df.filter("column_name = 'safe_temp_min_c'")
    assert collect_rows(min_temp_metadata_df) == [
        ("gold", "dim_product", "safe_temp_min_c", 3, "double", 6, 4)
    ]


@pytest.mark.parametrize("is_stopped", [False, True])
def test_isolated_build_drops_only_its_own_namespaces(
    spark, dirty, monkeypatch, is_stopped
):
    for other_target in (Target(), Target("ci", "pr_2")):
        build.publish_views(Sources(spark, dirty), "bronze", other_target)
    views_before = get_view_names(spark)
    if is_stopped:
        monkeypatch.setattr(build, "_log_failures", stop)
        with pytest.raises(SimulatedJobFailure):
            build.check_in_isolation(spark, dirty, Target("ci", "pr_1"))
    else:
        assert (
            build.check_in_isolation(spark, dirty, Target("ci", "pr_1")).failed_checks
            == 2
        )
    assert get_view_names(spark) == views_before


def test_isolated_build_rejects_default_target(spark, clean):
    with pytest.raises(ValueError):
        build.check_in_isolation(spark, clean, Target())


def test_publishes_only_complete_builds_that_pass_checks(
    spark, clean, dirty, tmp_path, monkeypatch
):
    destination = str(tmp_path / "warehouse")
    rejected_build = build.publish_if_clean(spark, dirty, destination)
    assert collect_rows(
        rejected_build.report.select("published", "live_rows").distinct()
    ) == [(False, None)]
    build.publish_if_clean(spark, clean, destination)
    monkeypatch.setattr(build, "quality_report", stop)
    with pytest.raises(SimulatedJobFailure):
        build.publish_if_clean(spark, dirty, destination)
    assert get_layer_store(spark, destination, "gold").read(FACT).count() == 2
    audit_df = get_layer_store(spark, destination, "audit").read(CHECK_RESULTS)
    assert_same_rows(
        collect_rows(audit_df.filter("passed").groupBy("attempt").count()),
        [(1, 67), (2, 69)],
    )


def test_union_of_valid_and_quarantined_rows_equals_input(
    spark, awkward, clean, tmp_path
):
    for source in (clean, awkward):
        quarantine(spark, Sources(spark, source), str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    for table, df in Sources(spark, awkward).items():
        assert_same_rows(
            collect_rows(
                store.read(table).union(
                    store.read(quarantine_table_name(table)).drop("reason")
                )
            ),
            collect_rows(df),
        )


def test_daily_runs_are_idempotent(spark, clean, tmp_path, monkeypatch):
    def run_batch(day, text):
        lines_df = frame(
            spark,
            "landing_lines",
            [record("landing_lines", 1, "sensor_readings", day, 2, text)],
        )
        return {
            row[:2]: row[2:]
            for row in collect_rows(
                daily.run_daily_batch(spark, clean, lines_df, str(tmp_path))
            )
        }

    excursion_line = f"M3,L1,D1,{at(15)},,9.5,C"
    in_range_line = f"M4,L1,D1,{at(30)},,5,C"
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(daily, "rebuild", stop)
        run_batch("monday", excursion_line)
    monday = run_batch("monday", excursion_line)
    assert monday["rows", "sensor_readings"] == (2, 3)
    assert monday["verdicts", "at_risk"] == (1, 2)
    assert monday["new_risk", "L1"] == (0, 45)
    assert run_batch("monday", excursion_line) == monday
    tuesday = run_batch("tuesday", in_range_line)
    assert (
        tuesday["rows", "sensor_readings"],
        tuesday["verdicts", "at_risk"],
        len(tuesday),
    ) == ((3, 4), (2, 1), 13)


def test_dashboard_refresh_writes_all_reports(spark, awkward, tmp_path):
    gold = build.publish_tables(spark, awkward, str(tmp_path))
    for _ in range(2):
        refresh_dashboard(gold, get_layer_store(spark, str(tmp_path), "dashboard"))
    dashboard_store = get_layer_store(spark, str(tmp_path), "dashboard")
    reports = (
        "risk_by_route_carrier",
        "excursions_by_product",
        "route_tradeoff",
        "risk_trend",
        "safer_alternatives",
    )
    for name in reports:
        assert_matches_sql(
            dashboard_store.read(name), awkward, load_sql_definition(name)
        )
