"""Micro-batch steps for readings: ingestion, deduplication, sessionization, hourly aggregation, scoring and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.times import clock_hour
from thermoline.operators.cleaning import (
    dedup_readings,
    dedup_interval_sql,
    build_leg_timelines,
    mark_duplicates,
    normalize_units,
)
from thermoline.operators.excursions import filter_excursion_readings, spoilage_alerts
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.relational import Tables, filter_by_keys, join_null_safe
from thermoline.operators.scoring import range_deviation
from thermoline.plans.incremental import Scores, append_history
from thermoline.plans.models import Models
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.sources.partitioned import Partitioned
from thermoline.sources.scratch import materialize
from thermoline.sources.store import TableStore
from thermoline.streaming.totals import upsert_totals

LANDED_READINGS = "landed_readings"
SEEN_READINGS = "seen_readings"
UNTIMED_READINGS = "untimed_readings"
DEDUP_READINGS = "dedup_readings"
SIGNAL_SESSIONS = "signal_sessions"
HOURLY_CONDITIONS = "hourly_conditions"
SPOILAGE_ALERTS = "spoilage_alerts"

SIGNAL_GAP_MINUTES = 20

_LEG_DEVICE_KEYS = ["leg_id", "device_id"]

SEEN = Partitioned(SEEN_READINGS, "day", ("reading_id",))
_LANDED = Partitioned(LANDED_READINGS, "ingest_date", ("reading_id",))
_UNTIMED = Partitioned(UNTIMED_READINGS, "ingested_at", ("reading_id",))
_DEDUPLICATED = Partitioned(DEDUP_READINGS, "reading_ts", ("reading_id",))
_SESSIONS = Partitioned(
    SIGNAL_SESSIONS, "last_reading_ts", (*_LEG_DEVICE_KEYS, "first_reading_ts")
)
_HOURS = Partitioned(HOURLY_CONDITIONS, "hour_start", ("product_id", "hour_start"))
_ALERTS = Partitioned(SPOILAGE_ALERTS, "trigger_ts", ("leg_id",))


def append_unseen_readings(store: TableStore, readings: DataFrame) -> DataFrame:
    """Append and return the readings not seen in any earlier batch, adding their event date as `day`."""
    return SEEN.append_unseen(
        store, readings.withColumn("day", F.to_date("reading_ts"))
    )


def land_readings(store: TableStore, batch: DataFrame) -> None:
    """Append each reading exactly once, with its Celsius value and `ingest_date`."""
    _LANDED.append_unseen(
        store,
        normalize_units(batch).withColumn("ingest_date", F.to_date("ingested_at")),
    )


def keep_deduplicated(
    store: TableStore, batch: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Append new non-duplicate readings and delete stored readings that late data reveals to be duplicates.

    New readings are deduplicated together with stored readings close to them in time. Additional data can never turn
    a duplicate into a non-duplicate, so deleted rows never need to be restored.
    """
    _UNTIMED.append(store, batch.filter("reading_ts IS NULL"))
    timestamped_df = batch.filter("reading_ts IS NOT NULL")
    if SEEN_READINGS not in store:
        _DEDUPLICATED.append(
            store,
            dedup_readings(append_unseen_readings(store, timestamped_df), rules).select(
                *batch.columns
            ),
        )
        return
    interval_sql = dedup_interval_sql(rules)
    days_sql = f"explode(sequence(to_date(reading_ts - {interval_sql}), to_date(reading_ts + {interval_sql}))) AS day"
    keys_df = timestamped_df.selectExpr(*_LEG_DEVICE_KEYS, days_sql).distinct()
    stored_readings = join_null_safe(
        SEEN.around(store, keys_df), keys_df, keys_df.columns
    ).withColumn("is_new", F.lit(False))
    readings = materialize(
        append_unseen_readings(store, timestamped_df)
        .withColumn("is_new", F.lit(True))
        .unionByName(stored_readings)
    )
    changes = materialize(
        mark_duplicates(build_leg_timelines(readings), rules)
        .rows()
        .filter("is_new <> is_duplicate")
    )
    inserts = changes.filter("is_new").select(*batch.columns)
    deletes = changes.filter("is_duplicate")
    _DEDUPLICATED.remove(store, deletes)
    _DEDUPLICATED.append(store, inserts)


def track_signal_sessions(
    store: TableStore, batch: DataFrame, gap_minutes: int = SIGNAL_GAP_MINUTES
) -> None:
    """Sessionize readings by leg and device, starting a new session after a gap longer than `gap_minutes`.

    Each new reading starts as a zero-length session. Merging it with the stored sessions may extend or combine them.
    """
    new_readings = append_unseen_readings(
        store, batch.select("reading_id", *_LEG_DEVICE_KEYS, "reading_ts").dropna()
    )
    intervals = new_readings.selectExpr(
        *_LEG_DEVICE_KEYS,
        "reading_ts AS first_reading_ts",
        "reading_ts AS last_reading_ts",
        "1L AS readings",
        "reading_id",
    )
    stored_sessions = None
    if SIGNAL_SESSIONS in store:
        lookback_df = new_readings.selectExpr(
            f"reading_ts - INTERVAL {gap_minutes} MINUTES AS last_reading_ts"
        )
        stored_sessions = materialize(
            join_null_safe(
                _SESSIONS.since(store, lookback_df),
                new_readings.select(*_LEG_DEVICE_KEYS).distinct(),
                _LEG_DEVICE_KEYS,
            )
        )
        intervals = intervals.unionByName(stored_sessions, allowMissingColumns=True)
    same_session_sql = (
        f"first_reading_ts - covered_until <= INTERVAL {gap_minutes} MINUTES"
    )
    sessions = (
        OrderedGroups.of(intervals, "leg_id", ["first_reading_ts", "reading_id"])
        .with_running(
            within=["device_id"],
            include_current=False,
            covered_until=("max", "last_reading_ts"),
        )
        .with_running(
            within=["device_id"], session_no=("sum", f"IF({same_session_sql}, 0, 1)")
        )
        .rows()
        .groupBy(*_LEG_DEVICE_KEYS, "session_no")
        .agg(
            F.expr("min(first_reading_ts) AS first_reading_ts"),
            F.expr("max(last_reading_ts) AS last_reading_ts"),
            F.expr("sum(readings) AS readings"),
        )
    )
    _SESSIONS.upsert(store, sessions.drop("session_no"), withdraw=stored_sessions)


def track_hourly_conditions(store: TableStore, batch: DataFrame, raw: Tables) -> None:
    """Update the reading count, min/mean/max Celsius temperature and out-of-range count per product and hour."""
    new_readings = append_unseen_readings(store, select_celsius_readings(batch))
    leg_ranges = _batch_models(new_readings, raw).leg_ranges
    # Force a sort-merge join. Otherwise a well-compressed batch would be broadcast, limiting the join's parallelism
    # to the few tasks that read the legs.
    partial_aggregates = (
        range_deviation(new_readings.join(leg_ranges.hint("merge"), "leg_id"))
        .withColumn("hour_start", clock_hour("reading_ts"))
        .selectExpr(
            "product_id",
            "hour_start",
            "1L AS readings",
            *(
                f"temperature_value_c AS {name}"
                for name in ("min_c", "mean_c", "max_c")
            ),
            "bigint(deviation_c > 0) AS out_of_range_readings",
        )
    )
    upsert_totals(
        store,
        _HOURS,
        partial_aggregates,
        readings="sum(readings)",
        min_c="min(min_c)",
        mean_c="sum(mean_c * readings) / sum(readings)",
        max_c="max(max_c)",
        out_of_range_readings="sum(out_of_range_readings)",
    )


def track_scores(store: TableStore, batch: DataFrame, scores: Scores) -> None:
    """Update drift status and the fact table, if enabled. Rescore a device's earlier legs when its status changes."""
    scores.refresh(store, append_history(store, batch, skip_known=False))


def raise_spoilage_alerts(
    store: TableStore,
    batch: DataFrame,
    raw: Tables,
    drift: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Upsert one alert per at-risk leg using the given `drift` status. Late data may shift or retract an alert."""
    readings = append_history(store, batch, skip_known=False)
    alerts = spoilage_alerts(
        filter_excursion_readings(
            _batch_models(readings, raw, rules).placed_intervals, drift
        ),
        rules,
    )
    _ALERTS.upsert(
        store,
        alerts,
        withdraw=readings.selectExpr("leg_id", "reading_ts AS trigger_ts"),
    )


def select_celsius_readings(readings: DataFrame) -> DataFrame:
    """Select reading ID, leg ID, timestamp and Celsius value, dropping rows with a null leg, timestamp or temperature."""
    non_null_df = readings.dropna(subset=["leg_id", "reading_ts", "temperature_value"])
    return normalize_units(non_null_df).select(
        "reading_id", "leg_id", "reading_ts", "temperature_value_c"
    )


def _batch_models(
    readings: DataFrame, raw: Tables, rules: Rules = DEFAULT_RULES
) -> Models:
    """Build models from only these readings and their legs and shipments, to avoid shuffling large tables per batch."""
    legs = materialize(filter_by_keys(raw["shipment_legs"], readings, "leg_id"))
    shipments = filter_by_keys(raw["shipments"], legs, "shipment_id")
    tables = {
        "sensor_readings": readings,
        "shipment_legs": legs,
        "shipments": shipments,
        "products": raw["products"],
    }
    return Models(tables, rules)
