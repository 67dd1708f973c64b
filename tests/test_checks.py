"""Test that data quality checks pass on a valid build and that each check type catches an injected fault."""

import pytest
from pyspark.sql import functions as F

from thermoline import Models
from thermoline.operators import checks
from thermoline.plans.models import FACT
from thermoline.plans.quality import quality_report
from thermoline.sources.scratch import materialize


@pytest.fixture(scope="module")
def sound(spark, clean):
    models = Models.at(spark, clean)
    derived_tables = models.layer("gold") | models.layer("silver")
    return models.layer("bronze") | {
        name: materialize(df) for name, df in derived_tables.items()
    }


def override_columns(rows, **overrides):
    return rows.withColumns(
        {name: F.expr(sql_expr) for name, sql_expr in overrides.items()}
    )


def test_valid_build_passes_all_69_checks(sound):
    assert [row.passed for row in quality_report(sound).collect()] == [True] * 69


def test_each_injected_fault_fails_only_its_own_check(sound):
    invalid_tables = {
        "carriers": override_columns(sound["carriers"], fuel_type="'Diesel'"),
        "routes": sound["routes"].union(sound["routes"]).union(sound["routes"]),
        "shipment_legs": override_columns(
            sound["shipment_legs"], device_id="string(NULL)"
        ),
        "sensor_readings": override_columns(sound["sensor_readings"], leg_id="'L404'"),
        "dedup_readings": override_columns(sound["dedup_readings"], leg_id="'L1'"),
        "normalize_units": override_columns(
            sound["normalize_units"], temperature_value_c="temperature_value_c + 0.02"
        ),
        "flag_readings": override_columns(
            sound["flag_readings"], is_drift_flagged="leg_id = 'L1'"
        ),
        "sequence_events": sound["sequence_events"].limit(0),
        FACT: override_columns(sound[FACT], has_missing_metadata="leg_id = 'L1'"),
    }
    failed_checks = (
        quality_report(sound | invalid_tables)
        .filter("NOT passed")
        .drop("passed")
        .collect()
    )
    assert set(map(tuple, failed_checks)) == {
        ("accepted_values", "carriers", "fuel_type", 1),
        ("unique", "routes", "route_id", 1),
        ("not_null", "shipment_legs", "device_id", 2),
        ("relationship", "sensor_readings", "leg_id", 2),
        ("reading_spacing", "dedup_readings", None, 1),
        ("unit_conversion", "normalize_units", None, 2),
        ("unscoreable_legs", FACT, None, 1),
        ("row_parity", "sequence_events", None, 1),
        ("metadata_resolution", FACT, None, 1),
    }


def test_unit_conversion_tolerance_applies_only_to_fahrenheit(sound):
    perturbed_df = override_columns(
        sound["normalize_units"], temperature_value_c="temperature_value_c + 0.005"
    )
    assert [
        row.temperature_unit
        for row in checks.check_unit_conversion(perturbed_df).collect()
    ] == ["C"]


@pytest.mark.parametrize("key", ["product_id", "route_id", "carrier_id"])
def test_null_dimension_key_fails_metadata_resolution(sound, key):
    assert (
        checks.check_metadata_resolution(
            override_columns(sound[FACT], **{key: "string(NULL)"})
        ).count()
        == 2
    )
