"""Fact table tests with manually computed results. Each leg lasts 60 minutes and has a safe range of 2 to 8 degrees."""

import pytest

from tests.support import (
    START,
    at,
    build_valid_tables,
    leg,
    reading,
    record,
    write_source,
)
from thermoline import Models, Rules

# Case -> (readings, expected (minutes out of range, max deviation, drift-flagged fraction, spoilage risk flag)).
# Each reading is (minute, temperature) or (minute, temperature, device).
CASES = {
    "on the bounds": ([(0, 2), (30, 8)], (0, 0, 0, False)),
    "at the threshold": ([(0, 5), (15, 9), (30, 10), (45, 5)], (30, 2, 0, False)),
    "too warm and too cold": ([(0, 5), (15, 9), (30, 10), (45, 1)], (45, 2, 0, True)),
    "a reading holds through a dropout": ([(0, 9), (45, 5)], (45, 1, 0, True)),
    "after the leg's end": ([(0, 5), (70, 12)], (0, 4, 0, False)),
    "minutes are truncated one by one": (
        [(0, 9), (15.5, 9), (31, 5)],
        (30, 1, 0, False),
    ),
    "partly drifted": (
        [(0, 9), (15, 12, "drifted"), (30, 5), (45, 5)],
        (15, 1, 0.25, False),
    ),
    "all drifted": ([(0, 9, "drifted"), (15, 9, "drifted")], (0, None, 1, None)),
    "drifted but in range": ([(0, 7, "drifted")], (0, None, 1, None)),
    "no readings": ([], (None, None, None, None)),
    "no product": ([(0, 50), (15, 50)], (0, None, 0, False)),
    "unlisted product": ([(0, 50), (15, 50)], (0, None, 0, False)),
    "no temperature": ([(0, None)], (0, 0, 0, False)),
}
PRODUCTS = {"no product": None, "unlisted product": "P404"}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    tables = {
        "shipments": [
            record(
                "shipments", case, PRODUCTS.get(case, "P1"), "R1", "C1", START.date()
            )
            for case in CASES
        ],
        "shipment_legs": [leg(case, case) for case in CASES] + [leg("orphan", "S404")],
        "sensor_readings": [
            reading(
                f"{case}/{minute}",
                case,
                device[0] if device else case,
                at(minute),
                temperature,
            )
            for case, (readings, _) in CASES.items()
            for minute, temperature, *device in readings
        ],
    }
    return write_source(
        tmp_path_factory.mktemp("scoring"), build_valid_tables() | tables
    )


def score_legs(spark, source, rules=Rules()):
    return {
        row.leg_id: row
        for row in Models.at(spark, source, rules).shipment_conditions.collect()
    }


@pytest.fixture(scope="module")
def fact(spark, source):
    return score_legs(spark, source)


@pytest.mark.parametrize("case", CASES)
def test_leg_metrics_match_expected(fact, case):
    row = fact[case]
    actual = (
        row.minutes_out_of_range,
        row.max_temp_deviation_c,
        row.pct_readings_drift_flagged,
        row.spoilage_risk_flag,
    )
    assert actual == CASES[case][1]
    assert row.estimated_emissions_kg == 90
    assert row.has_missing_metadata == (case == "no product")
    assert row.has_drift_affected_readings == ("drifted" in case)


def test_leg_without_shipment_is_not_scored(fact):
    assert fact.keys() == CASES.keys()


@pytest.mark.parametrize("threshold, at_risk", [(14, 5), (45, 0)])
def test_risk_threshold_controls_spoilage_flag(spark, source, threshold, at_risk):
    rows = score_legs(spark, source, Rules(risk_threshold_minutes=threshold)).values()
    assert sum(row.spoilage_risk_flag is True for row in rows) == at_risk


def test_unknown_range_unscoreable_affects_only_legs_without_safe_range(
    spark, source, fact
):
    strict_scores = score_legs(spark, source, Rules(unknown_range_unscoreable=True))
    changed_flags = {
        case: row.spoilage_risk_flag
        for case, row in strict_scores.items()
        if row != fact[case]
    }
    assert changed_flags == dict.fromkeys(PRODUCTS)
