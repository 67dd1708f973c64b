"""Tests that queries with a SQL definition return the same rows as that SQL."""

from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_same_rows,
    session_settings,
    run_concurrently,
)
from thermoline import queries
from thermoline.queries import catalog, load_sql_definition

QUERIES = catalog()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys()
    & {file.stem for file in Path(queries.__file__).parent.glob("*/*.sql")}
)
MODELS = [
    "flag_readings",
    "device_drift",
    "sequence_events",
    "dim_date",
    "shipment_conditions",
]


def assert_as_defined(spark, source, name):
    assert_matches_sql(
        QUERIES[name](spark, str(source)), source, load_sql_definition(name)
    )


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward):
    return run_concurrently(request, partial(assert_as_defined, spark, awkward))


@pytest.fixture(scope="module")
def on_realistic_data(request, spark, data_dir):
    return run_concurrently(
        request, partial(assert_as_defined, spark, data_dir / "sf0.01")
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty):
    return run_concurrently(request, partial(assert_as_defined, spark, empty))


@pytest.fixture(scope="module")
def with_hot_groups(request, spark, awkward):
    with session_settings(spark, LARGE_SCALE_CONF):
        return run_concurrently(request, partial(assert_as_defined, spark, awkward))


@pytest.mark.parametrize(
    "other",
    [
        [(1, 0.5)],
        [(1, 0.5), (1, 0.5001)],
        [(1, 0.5), (None, 0.5)],
        [(1, 0.5), (1, None)],
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5), (1, 0.5)], other)


@pytest.mark.parametrize(
    "name", [*MODELS, "validate_landing_lines", "reconcile_carrier_readings"]
)
def test_matches_sql_on_realistic_data(on_realistic_data, name):
    on_realistic_data[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "shipment_conditions",
        "sequence_events",
        "reading_disposition",
        "excursion_episodes",
        "check_reading_spacing",
        "quarantine_raw_rows",
        "profile_dropouts",
        "audit_leg_chains",
        "event_lifecycle_audit",
        "device_double_booking",
        "reconcile_carrier_readings",
        "stream_signal_sessions",
        "stream_delivery_conditions",
    ],
)
def test_matches_sql_with_skew_handling(with_hot_groups, name):
    with_hot_groups[name].result()
