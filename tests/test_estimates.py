"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_same_rows, collect_rows, fetch_sql_rows
from thermoline.operators.estimates import approx_active_devices
from thermoline.queries import catalog

# Query -> (SQL returning each group's key and values, allowed rank error, count column, quantile level by column).
QUANTILES = {
    "approx_excursions_by_product": (
        """SELECT product_id, list(minutes_out_of_range) FROM {shipment_conditions}
           WHERE spoilage_risk_flag IS NOT NULL AND minutes_out_of_range IS NOT NULL GROUP BY ALL""",
        0.01,
        "legs",
        {"median_minutes": 0.5, "p90_minutes": 0.9, "max_minutes": 1},
    ),
    "approx_temperature_quantiles": (
        """SELECT product_id, carrier_id, list(temperature_value_c) FROM {scored_readings}
           WHERE NOT is_drift_flagged AND temperature_value_c IS NOT NULL GROUP BY ALL""",
        0.002,
        "readings",
        {"p01_c": 0.01, "p50_c": 0.5, "p99_c": 0.99},
    ),
    "approx_ingest_lag": (
        """SELECT feed, ingested_at::DATE, list(date_sub('second', happened, ingested_at))
           FROM (SELECT 'sensor_readings' AS feed, reading_ts AS happened, ingested_at FROM sensor_readings
                 UNION ALL SELECT 'shipment_events', event_ts, ingested_at FROM shipment_events)
           WHERE happened IS NOT NULL AND ingested_at IS NOT NULL GROUP BY ALL""",
        0.002,
        "n_rows",
        {
            "p50_seconds": 0.5,
            "p95_seconds": 0.95,
            "p99_seconds": 0.99,
            "max_lag_seconds": 1,
        },
    ),
}


@pytest.fixture(params=["awkward", "large"])
def source(request, awkward, data_dir):
    return awkward if request.param == "awkward" else str(data_dir / "sf0.1")


@pytest.mark.parametrize("name", QUANTILES)
def test_quantiles_are_observed_values_within_rank_error(spark, source, name):
    sql, rank_error, count_column, levels = QUANTILES[name]
    groups = {
        tuple(key): sorted(values) for *key, values in fetch_sql_rows(source, sql)
    }
    for row in catalog()[name](spark, source).collect():
        values = groups.pop(row[: len(row) - len(levels) - 1])
        assert row[count_column] == len(values)
        assert [row[column] for column in levels] == sorted(
            row[column] for column in levels
        )
        for column, level in levels.items():
            min_rank = bisect_left(values, row[column]) + 1
            max_rank = bisect_right(values, row[column])
            tolerance = 0 if level == 1 else rank_error * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= level * len(values) <= max_rank + tolerance
            )
    assert not groups


def test_distinct_counts_are_within_five_percent(spark, source):
    exact = fetch_sql_rows(
        source,
        """SELECT grain, date_trunc(grain, reading_ts)::DATE, count(*),
                  count(DISTINCT device_id), count(DISTINCT leg_id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM sensor_readings)
           WHERE reading_ts IS NOT NULL GROUP BY ALL""",
    )
    estimated = collect_rows(catalog()["approx_active_devices"](spark, source))
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    readings_df = spark.range(200_000).selectExpr(
        "string(id) AS device_id",
        "string(NULL) AS leg_id",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 DAY * (id % 2) AS reading_ts",
    )
    baseline = collect_rows(approx_active_devices(readings_df).drop("readings"))
    assert_same_rows(
        collect_rows(
            approx_active_devices(readings_df.union(readings_df).repartition(5)).drop(
                "readings"
            )
        ),
        baseline,
    )
    for grain, _, device_count, leg_count in baseline:
        assert (device_count, leg_count) == (
            pytest.approx(100_000 if grain == "day" else 200_000, rel=0.05),
            0,
        )
