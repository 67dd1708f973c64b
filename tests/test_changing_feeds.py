"""Test that schema drift is normalized without masking real temperature excursions. The feed files are synthetic."""

from collections import defaultdict

import pytest

from tests.support import (
    assert_same_rows,
    at,
    build_valid_tables,
    leg,
    record,
    fetch_sql_rows,
    write_source,
)
from thermoline.queries.ingest import absorb_schema_drift

SECONDS = 1_710_034_200
MINUTES_PER_DAY = 1440
DEFAULT_HEADER = "leg_id,logger,measured_at,temp_c"
ALIASES = [
    ("Étape", "stage_no", 1),
    ("booking", "consignment_ref", 1),
    ("reading", "temp_tenths", 10),
]

# (header, line template, whether the unit is inferred). Every layout reports 5 C on leg L{0} at the same timestamp.
LAYOUTS = {
    "main format": (
        "leg_id,logger,reading_ts,temperature_value,temperature_unit",
        f"L{{0}},G{{0}},{at()},41,F",
        False,
    ),
    "carrier format": (
        "consignment_ref,stage_no,logger_serial,measured_epoch_ms,temp_tenths,temp_scale",
        f" s1 ,{{0}},G{{0}},{SECONDS}000,50, Celsius",
        False,
    ),
    "reordered": (
        '"Temp (K)",Epoch Seconds,Leg No,Shipment,Sensor',
        f"278.15,{SECONDS},{{0}},S1,G{{0}}",
        False,
    ),
    "listed names": (
        "booking,étape,logger,epoch_s,reading,unit,temp",
        f"S1,{{0}},G{{0}},{SECONDS},5,C,99",
        False,
    ),
    "unlisted name": (
        "leg_id,logger,measured_at,core,unit",
        f"L{{0}},G{{0}},{at()},410,F",
        True,
    ),
    "extended": (
        f"battery,{DEFAULT_HEADER},door",
        f'"9,5",L{{0}},G{{0}},{at()},5,shut',
        False,
    ),
    "now in fahrenheit": (DEFAULT_HEADER, f"L{{0}},G{{0}},{at()},41", True),
    "now in hundredths": (
        "leg_id,logger,measured_at,temp_tenths,unit",
        f"L{{0}},G{{0}},{at()},27815,kelvin",
        True,
    ),
    "no unit given": (
        "leg_id,logger,measured_at,temp",
        f"L{{0}},G{{0}},{at()},278.15",
        True,
    ),
}


def report(leg_no, value, day=0):
    return [
        f"L{leg_no},G{leg_no},{at(day * MINUTES_PER_DAY + minute)},{value}"
        for minute in range(12)
    ]


# The feed switches to tenths of a degree on day 3. Leg 4 has a real 20 C excursion before and after the switch.
RESCALED_LINES = [
    line
    for day in range(6)
    for leg_no in (1, 2, 3, 4)
    for line in report(
        leg_no, (20 if leg_no == 4 else 5) * (10 if day >= 3 else 1), day
    )
]
FEEDS = {
    name: [[header, *map(line.format, (1, 2, 3))]]
    for name, (header, line, _) in LAYOUTS.items()
} | {
    "faulty": [
        [
            DEFAULT_HEADER,
            f",G,{at()},5",
            "L1,G,noon,5",
            f"L1,G,{at()},warm",
            "L1,5",
            '"L1,,,',
            None,
            DEFAULT_HEADER,
        ]
    ],
    "one warm leg": [[DEFAULT_HEADER, *report(1, 20)]],
    "rescaled": [[DEFAULT_HEADER, *RESCALED_LINES]],
    "rescaled, in small files": [
        [DEFAULT_HEADER, *RESCALED_LINES[start::32]] for start in range(32)
    ],
}


@pytest.fixture(scope="module")
def absorbed(spark, tmp_path_factory):
    lines = [
        record("carrier_feed_lines", 0, feed, f"file {file_no}", line_no, text)
        for feed, files in FEEDS.items()
        for file_no, file_lines in enumerate(files)
        for line_no, text in enumerate(file_lines, start=1)
    ]
    tables = {
        "shipment_legs": [
            leg(f"L{leg_no}") | {"leg_sequence": leg_no} for leg_no in (1, 2, 3, 4)
        ],
        "carrier_feed_lines": lines,
        "feed_columns": [record("feed_columns", *alias) for alias in ALIASES],
    }
    by_feed = defaultdict(list)
    source = write_source(
        tmp_path_factory.mktemp("feeds"), build_valid_tables() | tables
    )
    for row in sorted(
        absorb_schema_drift(spark, source).collect(), key=lambda row: row.line_no
    ):
        by_feed[row.feed_id].append(row)
    return by_feed


@pytest.mark.parametrize("name", LAYOUTS)
def test_all_layouts_normalize_to_same_readings(absorbed, name):
    actual = [
        (r.leg_id, r.reading_ts, r.temperature_value_c, r.is_unit_inferred, r.status)
        for r in absorbed[name]
    ]
    assert actual == [
        (f"L{leg_no}", at(), 5.0, LAYOUTS[name][2], "accepted") for leg_no in (1, 2, 3)
    ]


def test_preserves_unknown_columns_and_declared_values(absorbed):
    assert absorbed["extended"][0].extra_fields == '{"battery":"9,5","door":"shut"}'
    assert absorbed["main format"][0].extra_fields is None
    assert absorbed["now in fahrenheit"][0].declared_value_c == 41.0


def test_invalid_lines_report_rejection_reason(absorbed):
    assert [row.status for row in absorbed["faulty"]] == [
        "no_leg",
        "no_time",
        "no_temperature",
    ] + ["malformed"] * 3


def test_single_leg_excursion_is_not_treated_as_unit_change(absorbed):
    assert {
        (row.temperature_value_c, row.status) for row in absorbed["one warm leg"]
    } == {(20.0, "unit_undecided")}


def test_detects_unit_change_without_masking_excursion(absorbed):
    for row in absorbed["rescaled"]:
        assert (row.temperature_value_c, row.status) == (
            20.0 if row.leg_id == "L4" else 5.0,
            "accepted",
        )
        assert row.is_unit_inferred == (row.reading_ts >= at(3 * MINUTES_PER_DAY))


def test_splitting_feed_across_files_does_not_change_values(absorbed):
    assert_same_rows(
        *(
            [row[4:] for row in absorbed[feed]]
            for feed in ("rescaled", "rescaled, in small files")
        )
    )


def test_normalized_sample_readings_are_near_safe_ranges(spark, data_dir):
    source = data_dir / "sf0.01"
    sql = "SELECT leg_id, safe_temp_min_c, safe_temp_max_c FROM {leg_context} JOIN products USING (product_id)"
    safe_ranges = {
        leg_id: bounds
        for leg_id, *bounds in fetch_sql_rows(source, sql)
        if None not in bounds
    }
    rows = absorb_schema_drift(spark, str(source)).collect()
    rows_with_range = [row for row in rows if row.leg_id in safe_ranges]
    accepted = [
        (safe_ranges[row.leg_id], row.temperature_value_c)
        for row in rows_with_range
        if row.status == "accepted"
    ]
    assert len(accepted) > 0.75 * len(rows)
    assert sum(
        low - 5 <= value <= high + 5 for (low, high), value in accepted
    ) > 0.95 * len(accepted)
