"""Tests that streaming matches batch results regardless of arrival order, micro-batch boundaries or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    at,
    build_valid_tables,
    leg,
    reading,
    record,
    collect_rows,
    session_settings,
    run_concurrently,
    write_source,
)
from thermoline import TableStore
from thermoline.plans.models import FACT
from thermoline.queries import catalog, load_sql_definition, streams
from thermoline.streaming import jobs
from thermoline.streaming.readings import (
    DEDUP_READINGS,
    LANDED_READINGS,
    UNTIMED_READINGS,
)
from thermoline.streaming.runner import FILES_PER_BATCH_SETTING

MINUTES_TO_MIDNIGHT = 22.5 * 60


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path / "source", build_valid_tables() | {"sensor_readings": []}
    )


@pytest.fixture
def destination(tmp_path):
    return str(tmp_path / "destination")


@pytest.fixture
def deliver(spark, source, destination):
    """Return a helper that appends a file of readings, resumes a query and collects its rows."""

    def append_and_resume(query, *readings):
        append_parquet_file(source, "sensor_readings", readings)
        return query(spark, source, destination).collect()

    return append_and_resume


@pytest.fixture(scope="module")
def in_three_batches(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("batches")
    shuffled_source = write_source(
        base_dir / "source", generate_edge_case_tables(seed=1), files=3
    )

    def assert_matches_batch(name):
        assert_matches_sql(
            catalog()[name](spark, shuffled_source, str(base_dir / name)),
            shuffled_source,
            load_sql_definition(name),
        )
        assert TableStore(spark, str(base_dir / name)).notes["last_batch"] == 2

    with session_settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        return run_concurrently(request, assert_matches_batch)


@pytest.mark.parametrize(
    "name", [name for name in catalog() if name.startswith("stream_")]
)
def test_out_of_order_micro_batches_match_batch_result(in_three_batches, name):
    in_three_batches[name].result()


@pytest.mark.parametrize("is_published", [False, True])
def test_writes_exactly_once_on_failure_before_or_after_publish(
    spark, source, destination, monkeypatch, is_published
):
    append_parquet_file(
        source,
        "sensor_readings",
        [reading("a", "L1", "D1", at()), reading("b", "L1", "D1", None)],
    )
    original_publish = TableStore.publish

    def failing_publish(store, **notes):
        if is_published:
            original_publish(store, **notes)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "publish", failing_publish)
        jobs.dedup_readings(spark, source).catch_up(destination)
    store = jobs.dedup_readings(spark, source).catch_up(destination)
    stored_ids = [
        collect_rows(store.read(name).select("reading_id"))
        for name in (DEDUP_READINGS, UNTIMED_READINGS)
    ]
    assert stored_ids == [[("a",)], [("b",)]]


def test_late_reading_replaces_duplicate_across_midnight(deliver):
    deliver(
        streams.stream_dedup_readings,
        reading("echo", "L1", None, at(MINUTES_TO_MIDNIGHT, 20)),
    )
    deduped_rows = deliver(
        streams.stream_dedup_readings,
        reading("original", "L1", None, at(MINUTES_TO_MIDNIGHT, -20)),
    )
    assert [row.reading_id for row in deduped_rows] == ["original"]


@pytest.mark.parametrize(
    "job, table",
    [(jobs.dedup_readings, DEDUP_READINGS), (jobs.shipment_conditions, FACT)],
)
def test_small_batch_rewrites_only_its_weekly_partition(
    spark, tmp_path, destination, job, table
):
    weeks = {f"W{week}": at(week * 7 * 1440) for week in range(10)}
    history = {
        "shipments": [
            record("shipments", key, "P1", "R1", "C1", start.date())
            for key, start in weeks.items()
        ],
        "shipment_legs": [leg(key, key) for key in weeks],
        "sensor_readings": [
            reading(key, key, "D1", start) for key, start in weeks.items()
        ],
    }
    source = write_source(tmp_path / "long", build_valid_tables() | history)
    before = job(spark, source).catch_up(destination).partitions(table)
    append_parquet_file(
        source,
        "sensor_readings",
        [reading("displacing", "W0", "D1", at(seconds=-5), 6.0)],
    )
    after = job(spark, source).catch_up(destination).partitions(table)
    assert (
        len(after) == 10
        and sum(after[partition] != before[partition] for partition in after) == 1
    )


def test_late_reading_merges_two_sessions(deliver):
    initial_readings = [
        reading("a", "L1", "D1", at(0)),
        reading("c", "L1", "D1", at(40)),
    ]
    assert len(deliver(streams.stream_signal_sessions, *initial_readings)) == 2
    merged_sessions = deliver(
        streams.stream_signal_sessions,
        reading("b", "L1", "D1", at(20)),
        initial_readings[0],
    )
    assert list(map(tuple, merged_sessions)) == [("L1", "D1", at(0), at(40), 3)]


def test_late_reading_retracts_alert(deliver):
    (alert,) = deliver(
        streams.stream_spoilage_alerts, reading("warm", "L1", "D1", at(0), 9.0)
    )
    assert (alert.trigger_reading_id, alert.minutes_at_trigger) == ("warm", 60)
    assert (
        deliver(streams.stream_spoilage_alerts, reading("cool", "L1", "D1", at(15)))
        == []
    )


def test_legs_are_unscoreable_before_the_first_file(
    spark, source, destination, tmp_path
):
    (tmp_path / "source" / "sensor_readings.parquet" / "part-000.parquet").unlink()
    fact_df = streams.stream_shipment_conditions(spark, source, destination)
    assert [row.spoilage_risk_flag for row in fact_df.collect()] == [None, None]


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sensor_readings"):
        jobs.ingest_readings(spark, str(tmp_path))


def test_running_job_picks_up_new_files(spark, source, destination):
    query = jobs.ingest_readings(spark, source).start(
        destination, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_parquet_file(
            source, "sensor_readings", [reading("a", "L1", "D1", at())] * 2
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert TableStore(spark, destination).read(LANDED_READINGS).count() == 1
