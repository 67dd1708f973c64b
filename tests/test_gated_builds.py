"""Tests that concurrent gated builds publish sequentially and keep per-reading overhead low."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    build_valid_tables,
    get_executed_plan,
    leg,
    collect_rows,
    write_source,
)
from thermoline.functions.temperature import fahrenheit_to_celsius
from thermoline.operators.check_suite import Check, run_checks
from thermoline.plans import build
from thermoline.plans.models import FACT
from thermoline.queries import builds, load_sql_definition


def count_published_legs(spark, destination):
    return build.get_layer_store(spark, destination, "gold").read(FACT).count()


def test_first_build_stays_published_when_second_build_fails(
    spark, clean, tmp_path, monkeypatch
):
    original_build_candidate = build.build_candidate

    def fail_on_clean_source(session, source, *args):
        if source == clean:
            raise InterruptedError
        return original_build_candidate(session, source, *args)

    monkeypatch.setattr(build, "build_candidate", fail_on_clean_source)
    with pytest.raises(InterruptedError):
        builds.gated_publish(spark, clean, str(tmp_path))
    assert count_published_legs(spark, str(tmp_path)) == 2


def test_candidate_is_unpublished_until_promoted_then_replaces_newer_release(
    spark, clean, tmp_path
):
    three_leg_source = write_source(
        tmp_path / "longer",
        build_valid_tables() | {"shipment_legs": [leg("L1"), leg("L2"), leg("L3")]},
    )
    destination = str(tmp_path / "warehouse")
    candidate = build.build_candidate(spark, three_leg_source, destination)
    assert FACT not in build.get_layer_store(spark, destination, "gold")
    build.publish_tables(spark, clean, destination)
    with pytest.raises(ValueError):
        build.promote_candidate(candidate, str(tmp_path / "elsewhere"))
    assert count_published_legs(spark, destination) == 2
    assert build.promote_candidate(candidate, destination).failed_checks == 0
    assert count_published_legs(spark, destination) == 3


def test_not_null_check_does_not_cast_values_to_string(spark):
    df = spark.range(9).selectExpr("nullif(id % 3, 0) / 7 AS share")
    report_df = run_checks([Check("not_null", "rows", "share")], {"rows": df})
    assert collect_rows(report_df.select("failures")) == [(3,)]
    assert not re.search(r"cast\(.* as string\)", get_executed_plan(report_df))


def test_fahrenheit_to_celsius_matches_decimal_rounding(spark):
    extremes = (
        "31.9999D, 1e7, 3e7, 1e15, -1e300, 1e308, double('nan'), double('inf'), NULL"
    )
    thousandths_df = spark.range(-500_000, 500_000).selectExpr("id / 1000D AS degrees")
    degrees_df = thousandths_df.union(spark.sql(f"SELECT explode(array({extremes}))"))
    expected = F.expr("string(round((degrees - 32) * 5 / 9, 2))")
    assert (
        degrees_df.filter(
            ~fahrenheit_to_celsius("degrees").cast("string").eqNullSafe(expected)
        ).count()
        == 0
    )
