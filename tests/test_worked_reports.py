"""Tests of profiles, validations and reports against hand-calculated results for six legs.

The safe range is 2 to 8 degrees, and every leg covers 100 km in an hour. C1 emits 0.9 kg/km and C2 emits 1.2 kg/km.

| Leg | Shipment, carrier | Minutes out of range | Risk status   | Known failure |
| L1  | S1, C1            | 45                   | at risk       | yes           |
| L2  | S1, C1            | 15                   | not at risk   | yes           |
| L3  | S2, C2            | 0                    | not at risk   | no            |
| L4  | S2, C2            | 0                    | all drifted   | no            |
| L5  | S2, C2            | unknown              | no readings   | yes           |
| L6  | S3, C1            | 0, with no product   | not at risk   | no            |
"""

from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    at,
    build_valid_tables,
    leg,
    reading,
    record,
    collect_rows,
    run_concurrently,
    write_source,
)
from thermoline.queries import catalog
from thermoline.schemas import RAW_TABLES

SUNDAY = date(2024, 3, 10)
LEGS = {"L1": "S1", "L2": "S1", "L3": "S2", "L4": "S2", "L5": "S2", "L6": "S3"}
CHAINS = {
    "L1": {"is_final_leg": False},
    "L2": {"leg_sequence": 2},
    "L5": {"leg_start_ts": at(90, 0.5), "leg_end_ts": at(150, 0.5)},
}
TABLES = build_valid_tables() | {
    "carriers": [
        record("carriers", "C1", "Haulage", "diesel", 0.9),
        record("carriers", "C2", "Chill", "diesel", 1.2),
    ],
    "shipments": [
        record("shipments", "S1", "P1", "R1", "C1", SUNDAY),
        record("shipments", "S2", "P1", "R1", "C2", date(2024, 3, 8)),
        record("shipments", "S3", None, None, "C1", SUNDAY),
        record("shipments", "S4", "P1", None, "C1", SUNDAY),
    ],
    "shipment_legs": [
        leg(leg_id, shipment_id)
        | {"has_cold_chain_break": leg_id in ("L1", "L2", "L5")}
        | CHAINS.get(leg_id, {})
        for leg_id, shipment_id in LEGS.items()
    ],
    "sensor_readings": [
        reading("a", "L1", "D1", at(0)),
        reading("echo", "L1", "D1", at(0, 30)),
        reading("late", "L1", "D1", at(15), 9.0)
        | {"ingested_at": datetime(2024, 6, 1)},
        reading("b", "L2", "D2", at(45), 10.0),
        reading("c", "L3", "D3", at(0)),
        reading("d", "L6", "D3", at(0), 30.0),
        *(
            reading(f"biased {leg_id}", leg_id, "D9", at(60), 7.0)
            for leg_id in ("L2", "L3", "L4")
        ),
    ],
    "shipment_events": [
        record("shipment_events", "E1", "S1", "L2", "delivered", at(60), at(58, 0.5))
    ]
    * 2,
}

# Query name -> (columns to compare, expected rows).
EXPECTED = {
    "profile_volumes": ("*", list(zip(RAW_TABLES, [1, 2, 1, 4, 6, 9, 2]))),
    "profile_missing_refs": ("*", [(4, 1, 2, 1)]),
    "profile_dropouts": (
        "expected_readings, observed_readings, missing_readings, longest_gap_minutes",
        [
            (5, 2, 3, 15),
            (5, 2, 3, 15),
            (5, 2, 3, 60),
            (5, 1, 4, None),
            (5, 0, 5, None),
            (5, 1, 4, None),
        ],
    ),
    "profile_duplicates": (
        "*",
        [("D1", 3, 1, 1 / 3), ("D2", 1, 0, 0.0), ("D3", 2, 0, 0.0), ("D9", 3, 0, 0.0)],
    ),
    "profile_drift": ("*", [(4, 1, 8, 3)]),
    "profile_out_of_sequence": ("event_id, lead_seconds", [("E1", 119)]),
    "risk_distribution": ("*", [(True, 1), (False, 3), (None, 2)]),
    "risk_vs_ground_truth": (
        "*",
        [
            (True, True, 1, 1 / 3, 0.5),
            (True, False, 1, 1 / 3, 0.5),
            (True, None, 1, 1 / 3, None),
            (False, False, 2, 2 / 3, 1.0),
            (False, None, 1, 1 / 3, None),
        ],
    ),
    "reconcile_star": ("expected, actual", [(6, 6), (2, 2), (2, 2), (2, 2), (0, 0)]),
    "drift_limit_sweep": (
        "*",
        [
            *((limit, 2, 1, 1, 0) for limit in (0.5, 1.0, 1.5, 2.0)),
            (3.0, 1, 1, 1, 0),
            (4.0, 1, 1, 1, 0),
        ],
    ),
    "missed_breaks": (
        "leg_id, miss_reason",
        [("L2", "too_short"), ("L5", "no_readings")],
    ),
    "risk_by_route_carrier": (
        "route_id, carrier_id, legs, unscoreable_legs, risk_rate, risk_rank",
        [
            ("R1", "C1", 2, 0, 0.5, 1),
            ("R1", "C2", 3, 2, 0.0, 2),
            ("UNKNOWN", "C1", 1, 0, 0.0, 2),
        ],
    ),
    "excursions_by_product": (
        "product_id, legs, mean_minutes, median_minutes, p90_minutes, max_minutes",
        [("P1", 3, 20.0, 15.0, 39.0, 45), ("UNKNOWN", 1, 0.0, 0.0, 0.0, 0)],
    ),
    "route_tradeoff": (
        "route_id, risk_rate, total_emissions_kg, emissions_kg_per_shipment, emissions_kg_per_km",
        [("R1", 1 / 3, 540.0, 270.0, 1.08), ("UNKNOWN", 0.0, 90.0, 90.0, 0.9)],
    ),
    "risk_trend": (
        "grain, day(period_start), legs, risk_rate",
        [
            ("day", 8, 3, 0.0),
            ("day", 9, 0, None),
            ("day", 10, 3, 1 / 3),
            ("week", 4, 6, 0.25),
            ("month", 1, 6, 0.25),
        ],
    ),
    "safer_alternatives": (
        "*",
        [("R1", "C1", 0.5, "C2", 0.0, 0.3), ("R1", "C2", 0.0, None, None, None)],
    ),
    "new_risk_flags": (
        "leg_id, minutes_out_of_range, previous_minutes",
        [("L1", 45, 0)],
    ),
    "shipment_risk_summary": (
        "shipment_id, minutes_out_of_range, shipment_risk_flag",
        [("S1", 60, True), ("S2", 0, None), ("S3", 0, False)],
    ),
    "audit_leg_chains": (
        "*",
        [
            ("S1", 2, True, 0, 3600, 200.0, 200.0),
            ("S2", 3, False, 1800, 3600, 300.0, 200.0),
            ("S3", 1, True, 0, 0, 100.0, None),
            ("S4", 0, False, None, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    source = write_source(tmp_path_factory.mktemp("worked"), TABLES)

    def collect_query_rows(name):
        return collect_rows(
            catalog()[name](spark, source).selectExpr(*EXPECTED[name][0].split(", "))
        )

    return run_concurrently(request, collect_query_rows)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name][1])
