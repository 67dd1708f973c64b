"""Tests for validating, loading and merging lines from landing files. The malformed lines are synthetic."""

from datetime import date

import pytest

from tests.support import assert_same_rows, frame, record, collect_rows
from thermoline import Sources, TableStore
from thermoline.plans.landing import (
    REJECTED_LINES,
    copy_missing_tables,
    load_lines,
    merge_batch,
    read_new_files,
)
from thermoline.queries.ingest import load_landing_readings
from thermoline.sources.landing import read_landing_files, validate_lines

LINE_CASES = [
    ("Shipments", "S1,,,,", "unknown_table"),
    ("shipments", None, "blank"),
    ("shipments", "", "blank"),
    ("shipments", '"shipment_id",product_id,route_id,carrier_id,ship_date', "header"),
    ("shipments", " ", "malformed"),
    ("shipments", "S1,,,,,", "malformed"),
    ("shipments", 'S1,"P,,,', "malformed"),
    ("shipments", 'S1, "P",,,', "malformed"),
    ("shipments", '"",P1,,,never', "missing_id"),
    ("shipments", "S1,,,,2024-6-1", "bad_value"),
    ("shipments", "S1,,,,2023-02-29", "bad_value"),
    ("shipments", "S1,,,,2024-02-29\n", "bad_value"),
    ("shipments", 'S1,"a,""b""",,"",2024-02-29', "accepted"),
    ("shipments", 'S1,"' + 'x""' * 20_000 + '",,,', "accepted"),
    (
        "shipment_legs",
        "L1,,-9223372036854775808,,-0.5,2024-06-01 23:59:59.123456,,tRUE,False",
        "accepted",
    ),
    ("shipment_legs", "L1,,9223372036854775808,,,,,,", "bad_value"),
    ("shipment_legs", "L1,,+1,,,,,,", "bad_value"),
    ("shipment_legs", "L1,,٣,,,,,,", "bad_value"),
    ("shipment_legs", "L1,,,,1e3,,,,", "bad_value"),
    ("shipment_legs", "L1,,,," + "9" * 400 + ",,,,", "bad_value"),
    ("shipment_legs", "L1,,,,,2024-06-01,,,", "bad_value"),
    ("shipment_legs", "L1,,,,,2024-06-01 23:59:60,,,", "bad_value"),
    ("shipment_legs", "L1,,,,,2024-06-01 00:00:00.1234567,,,", "bad_value"),
    ("shipment_legs", "L1,,,,,,,1,", "bad_value"),
]


def build_landing_lines(spark, day, entries):
    lines = [
        record("landing_lines", i, table, f"{day}/{table}", i, text)
        for i, (table, text) in enumerate(entries)
    ]
    return frame(spark, "landing_lines", lines)


@pytest.fixture(scope="module")
def statuses(spark):
    validated_df = validate_lines(
        build_landing_lines(spark, "day", [case[:2] for case in LINE_CASES])
    )
    return dict(collect_rows(validated_df.select("line_id", "status")))


@pytest.mark.parametrize("no", range(len(LINE_CASES)))
def test_line_status(statuses, no):
    assert statuses[no] == LINE_CASES[no][2]


def test_landing_load_is_idempotent(spark, awkward, tmp_path):
    initial_rows = collect_rows(load_landing_readings(spark, awkward, str(tmp_path)))
    rejected_df = TableStore(spark, str(tmp_path)).read(REJECTED_LINES)
    assert (
        rejected_df.filter("status = 'malformed' AND line_text IS NOT NULL").count() > 0
    )
    assert_same_rows(
        collect_rows(load_landing_readings(spark, awkward, str(tmp_path))), initial_rows
    )
    assert (
        TableStore(spark, str(tmp_path)).read(REJECTED_LINES).count()
        == rejected_df.count()
    )


def test_merge_upserts_shipments_keeps_existing_readings_and_ignores_replays(
    spark, clean, tmp_path
):
    monday = [
        ("shipments", "S1,P2,,,"),
        ("sensor_readings", "M1,L9,,,,,"),
        ("sensor_readings", "M3,L1,,,,,"),
    ]
    tuesday = [
        ("shipments", "S1,P3,,,"),
        ("shipments", "S2,,,,"),
        ("shipments", 'S1,"P""4",,,2024-06-01'),
    ]
    store = TableStore(spark, str(tmp_path))
    copy_missing_tables(store, Sources(spark, clean))
    for day, entries in (("monday", monday), ("tuesday", tuesday), ("monday", monday)):
        merge_batch(store, build_landing_lines(spark, day, entries))
    shipments_df = store.read("shipments").select(
        "shipment_id", "product_id", "route_id", "ship_date"
    )
    assert_same_rows(
        collect_rows(shipments_df),
        [("S1", 'P"4', None, date(2024, 6, 1)), ("S2", None, None, None)],
    )
    readings_df = store.read("sensor_readings").select("reading_id", "leg_id")
    assert_same_rows(
        collect_rows(readings_df), [("M1", "L1"), ("M2", "L2"), ("M3", "L1")]
    )


def test_out_of_order_lines_and_corrections_are_applied_once(spark, clean, tmp_path):
    store = TableStore(spark, str(tmp_path))
    copy_missing_tables(store, Sources(spark, clean).verified(["shipments"]))

    def merge_lines(*entries):
        lines = [
            record("landing_lines", line_id, "shipments", "one.csv", line_no, text)
            for line_id, line_no, text in entries
        ]
        actions_df = merge_batch(
            store, frame(spark, "landing_lines", lines), ["shipments"]
        )
        return dict(collect_rows(actions_df.select("row_id", "action")))

    assert merge_lines((4, 4, "S4,P4,,,")) == {"S4": "inserted"}
    assert merge_lines((2, 2, "S2,P2,,,"), (3, 3, "S4,outdated,,,")) == {
        "S2": "inserted",
        "S4": "unchanged",
    }
    assert merge_lines((9, 4, "S4,corrected,,,"), (8, 2, "S2,P2,,,")) == {
        "S4": "updated"
    }
    assert merge_lines((4, 4, "S4,P4,,,"), (9, 4, "S4,corrected,,,")) == {}
    product_by_shipment = dict(
        collect_rows(store.read("shipments").select("shipment_id", "product_id"))
    )
    assert product_by_shipment == {"S1": "P1", "S2": "P2", "S4": "corrected"}
    assert merge_lines((12, 4, "S4,P4,,,")) == {"S4": "updated"}


def test_reads_only_new_and_modified_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    day_dir = tmp_path / "landing" / "a day"
    day_dir.mkdir(parents=True)
    for name in ("shipments-1.csv", "shipments-2.csv"):
        (day_dir / name).write_text("S1,,,,\n")
    load_lines(store, read_new_files(store, str(day_dir.parent)))
    assert read_new_files(store, str(day_dir.parent)).isEmpty()
    (day_dir / "shipments-1.csv").write_text("S1,P1,,,\n")
    assert collect_rows(
        read_new_files(store, str(day_dir.parent)).select("line_id", "line_text")
    ) == [(3, "S1,P1,,,")]


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    files = {
        "2024-06-01/shipments-000.csv": "shipments",
        "2024-06-02/shipment_legs.csv": "shipment_legs",
    }
    texts = [f"line {i}" for i in range(60)] + [""]
    for name in files:
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("".join(f"{text}\n" for text in texts))
    lines = [
        (table, name, line_no, text)
        for name, table in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    expected = [(line_id, *line) for line_id, line in enumerate(lines, start=1)]
    assert_same_rows(
        collect_rows(read_landing_files(spark, str(tmp_path)).drop("file_version")),
        expected,
    )
