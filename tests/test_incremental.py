"""Tests for incremental fact table refresh after late-arriving readings or changes to drift flags, legs and rules."""

from datetime import date

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    build_valid_tables,
    frame,
    leg,
    reading,
    collect_rows,
    write_source,
)
from thermoline import Models, Rules, Sources, TableStore
from thermoline.operators import relational
from thermoline.plans.incremental import READING_HISTORY, Scores, append_history
from thermoline.plans.models import FACT


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_drift_flag_change_rescores_legs_without_new_readings(spark, store, tmp_path):
    tables = build_valid_tables() | {"shipment_legs": [leg("L1"), leg("L2"), leg("L3")]}
    scorer = Scores(Sources(spark, write_source(tmp_path, tables)))

    def refresh_risk_flags(*readings):
        scorer.refresh(
            store, append_history(store, frame(spark, "sensor_readings", readings))
        )
        return [
            flag
            for (flag,) in collect_rows(
                store.read(FACT).orderBy("leg_id").select("spoilage_risk_flag")
            )
        ]

    assert refresh_risk_flags(
        reading("a", "L1", "D", at(), 9.0), reading("b", "L2", "D", at(), 5.0)
    ) == [True, False, None]
    # A high reading on a third leg flags the device for drift.
    assert refresh_risk_flags(reading("c", "L3", "D", at(seconds=30), 9.0)) == [
        None,
        None,
        None,
    ]
    # A late-arriving reading makes reading "c" a duplicate, which clears the drift flag.
    assert refresh_risk_flags(reading("d", "L3", "D", at(), 5.0)) == [
        True,
        False,
        False,
    ]


def test_refresh_matches_full_rebuild_after_leg_or_rule_changes(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_LISTED_KEYS", 5)
    original = generate_edge_case_tables()
    shipments = original["shipments"]
    legs = original["shipment_legs"]
    changed = original | {
        "shipments": [
            shipments[0] | {"product_id": "P2", "ship_date": date(2023, 1, 1)},
            *shipments[2:],
        ],
        "shipment_legs": [
            legs[0] | {"leg_end_ts": at(5000)},
            *legs[4:],
            leg("L91", "S5"),
            leg("no readings", "S5"),
        ],
    }
    before, after = (
        Sources(spark, write_source(tmp_path / str(i), tables))
        for i, tables in enumerate((original, changed))
    )
    Scores(before).refresh(store, append_history(store, before["sensor_readings"]))
    for rules in (Rules(), Rules(risk_threshold_minutes=5, drift_limit_c=0.5)):
        Scores(after, rules).refresh(store, frame(spark, "sensor_readings", []))
        assert_same_rows(
            collect_rows(store.read(FACT)),
            collect_rows(Models(after, rules).shipment_conditions),
        )


def test_append_history_is_idempotent_and_keeps_duplicates_within_batch(spark, store):
    batch_df = frame(
        spark,
        "sensor_readings",
        [reading("a", "L1", "D", None)] * 2 + [reading("b", "L1", "D", at())],
    )
    assert [append_history(store, batch_df).count() for _ in range(2)] == [3, 3]
    assert store.read(READING_HISTORY).count() == 3


def test_append_history_returns_full_history_of_affected_legs_only(spark, store):
    history = [
        reading("a", "L1", "D", at(-500_000)),
        reading("b", "L1", "D", None),
        reading("c", "L2", "D", at()),
    ]
    append_history(store, frame(spark, "sensor_readings", history))
    affected_df = append_history(
        store, frame(spark, "sensor_readings", [reading("d", "L1", "D", at())])
    )
    assert sorted(row.reading_id for row in affected_df.collect()) == ["a", "b", "d"]
