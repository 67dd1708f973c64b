"""Tests for the bronze and silver layers, with manually computed expected values."""

from datetime import date, datetime

import pytest

from tests.support import (
    at,
    build_valid_tables,
    frame,
    leg,
    reading,
    record,
    collect_rows,
    write_source,
)
from thermoline import Models, Rules
from thermoline.operators.cleaning import dedup_readings, normalize_units
from thermoline.operators.dimensions import (
    dim_date,
    dim_product,
    exclude_unknown_member,
)
from thermoline.operators.events import sequence_events
from thermoline.operators.staging import MissingColumnsError, stage_table

# Case -> (reading offsets in seconds for one device and leg, indices of the readings kept after deduplication).
DUPLICATE_CASES = {
    "ordinary": ([0, 5, 900], [0, 2]),
    "at the gap": ([0, 60], [0]),
    "just past the gap": ([0, 61], [0, 1]),
    "fractions are dropped": ([0.6, 61.5], [0]),
    "a chain leaves its first": ([0, 50, 100, 150], [0]),
    "a tie goes to the lower id": ([0, 0], [0]),
    "untimed readings stay": ([None, None, 0], [0, 1, 2]),
    "across a change of the local clock": ([1790, 1810], [0]),
}

# Case -> (one device's temperatures per leg, expected (leg count, rounded mean offset, drift flag)).
# The midpoint of the safe range is 5 degrees on every leg.
DRIFT_CASES = {
    "on both limits": ([[6.5], [6.5], [6.5]], (3, 1.5, True)),
    "the unrounded mean decides": ([[6.496], [6.496], [6.496]], (3, 1.5, False)),
    "too few legs": ([[9.0], [9.0]], (2, 4.0, False)),
    "too cold": ([[3.0], [3.0], [3.0]], (3, -2.0, True)),
    "readings weigh alike": ([[5.0], [5.0], [8.0] * 4], (3, 2.0, True)),
    "a tie rounds away from zero": ([[4.0, 3.99]], (1, -1.01, False)),
    "no values on enough legs": ([[None], [None], [None]], (3, None, None)),
}


@pytest.fixture(scope="module")
def survivors(spark):
    readings = [
        reading(
            f"{case}/{i}", case, "D1", None if offset is None else at(seconds=offset)
        )
        for case, (offsets, _) in DUPLICATE_CASES.items()
        for i, offset in enumerate(offsets)
    ]
    return {
        row.reading_id
        for row in dedup_readings(
            frame(spark, "sensor_readings", readings[::-1])
        ).collect()
    }


@pytest.fixture(scope="module")
def verdicts(spark, tmp_path_factory):
    readings = [
        reading(
            f"{case}/{leg_index}/{i}", f"L{leg_index}", case, at(15 * i), temperature
        )
        for case, (legs, _) in DRIFT_CASES.items()
        for leg_index, temperatures in enumerate(legs)
        for i, temperature in enumerate(temperatures)
    ]
    tables = build_valid_tables() | {
        "shipment_legs": [leg(f"L{i}") for i in range(3)],
        "sensor_readings": readings,
    }
    drift_df = Models.at(
        spark, write_source(tmp_path_factory.mktemp("drift"), tables)
    ).device_drift
    return {row[0]: row[1:] for row in collect_rows(drift_df)}


@pytest.mark.parametrize("case", DUPLICATE_CASES)
def test_dedup_keeps_expected_readings(survivors, case):
    offsets, expected_indices = DUPLICATE_CASES[case]
    assert [
        i for i in range(len(offsets)) if f"{case}/{i}" in survivors
    ] == expected_indices


def test_dedup_is_scoped_to_leg_and_device(spark):
    readings = [
        reading("a", "L1", "D1", at()),
        reading("b", "L1", "D2", at()),
        reading("c", None, "D1", at()),
    ]
    assert dedup_readings(frame(spark, "sensor_readings", readings)).count() == 3


def test_duplicate_gap_is_configurable(spark):
    readings_df = frame(
        spark,
        "sensor_readings",
        [reading(str(s), "L1", "D1", at(seconds=s)) for s in (0, 10, 21)],
    )
    assert dedup_readings(readings_df, Rules(duplicate_gap_seconds=10)).count() == 2


def test_dedup_is_idempotent(spark, awkward):
    deduped_df = Models.at(spark, awkward).dedup_readings
    assert dedup_readings(deduped_df).count() == deduped_df.count()


def test_normalize_units_converts_only_uppercase_f(spark):
    cases = [
        (41, "F", 5),
        (40, "F", 4.44),
        (-4, "F", -20),
        (5.123, "C", 5.123),
        (41, "f", 41),
        (41, None, 41),
    ]
    cases.append((None, "F", None))
    readings_df = frame(
        spark,
        "sensor_readings",
        [reading("a", "L1", "D1", at(), *case[:2]) for case in cases],
    )
    assert [row[-3:] for row in collect_rows(normalize_units(readings_df))] == cases


@pytest.mark.parametrize("case", DRIFT_CASES)
def test_drift_detection(verdicts, case):
    assert verdicts[case] == DRIFT_CASES[case][1]


def test_events_are_sequenced_by_event_time(spark):
    events = [
        record("shipment_events", f"E{9 - i}", "S1", "L1", "delivered", at(i), at(-i))
        for i in range(3)
    ]
    sequenced_df = sequence_events(frame(spark, "shipment_events", events))
    assert dict(collect_rows(sequenced_df.select("event_id", "event_sequence"))) == {
        "E9": 1,
        "E8": 2,
        "E7": 3,
    }


def test_dim_date_includes_both_endpoints_and_leap_day(spark):
    shipments_df = frame(spark, "shipments", [{"ship_date": date(2024, 2, 28)}])
    legs_df = frame(spark, "shipment_legs", [{"leg_end_ts": datetime(2024, 3, 3, 1)}])
    dates_df = dim_date(shipments_df, legs_df).select(
        "day_of_month", "day_of_week", "is_weekend"
    )
    assert collect_rows(dates_df) == [
        (28, 4, False),
        (29, 5, False),
        (1, 6, False),
        (2, 7, True),
        (3, 1, True),
    ]


def test_dim_date_is_empty_when_start_is_after_end(spark):
    shipments_df = frame(spark, "shipments", [{"ship_date": date(2025, 1, 1)}])
    assert dim_date(shipments_df, frame(spark, "shipment_legs", [leg("L1")])).isEmpty()


def test_exclude_unknown_member_keeps_source_product_named_unknown(spark):
    products_df = frame(
        spark, "products", [record("products", "UNKNOWN", "Unknown product")]
    )
    assert collect_rows(
        exclude_unknown_member(dim_product(products_df))
    ) == collect_rows(products_df)


def test_staging_selects_schema_columns_and_converts_timestamps_to_utc(spark):
    events_df = frame(spark, "shipment_events", build_valid_tables()["shipment_events"])
    raw_df = events_df.drop("event_ts").selectExpr(
        "1 AS extra", f"TIMESTAMP '{at()}Z' AS event_ts", "*"
    )
    assert collect_rows(stage_table(raw_df, "shipment_events")) == collect_rows(
        events_df
    )


def test_staging_error_names_missing_column(spark):
    with pytest.raises(MissingColumnsError, match="fuel_type"):
        stage_table(frame(spark, "carriers", []).drop("fuel_type"), "carriers")
