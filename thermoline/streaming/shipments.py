"""Micro-batch steps that track shipment status and pre-delivery temperatures from scan events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.times import EPOCH, MICROSECONDS_PER_HOUR, elapsed
from thermoline.operators.events import EVENT_TYPES
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.operators.relational import filter_by_keys, join_aggregate
from thermoline.sources.partitioned import Partitioned
from thermoline.sources.scratch import materialize
from thermoline.sources.store import TableStore
from thermoline.streaming.readings import (
    SEEN,
    select_celsius_readings,
    append_unseen_readings,
)
from thermoline.streaming.totals import upsert_totals

SEEN_EVENTS = "seen_events"
SHIPMENT_STATUS = "shipment_status"
DELIVERY_CONDITIONS = "delivery_conditions"

_DELIVERY = ["event_id", "shipment_id", "leg_id", "event_ts"]

_SEEN_EVENTS_TABLE = Partitioned(SEEN_EVENTS, "day", ("event_id",))
_STATUS = Partitioned(SHIPMENT_STATUS, "first_event_ts", ("shipment_id",))
_DELIVERIES = Partitioned(DELIVERY_CONDITIONS, "event_ts", ("event_id",))


def track_shipment_status(store: TableStore, batch: DataFrame) -> None:
    """Upsert each shipment's latest status by event time, with `status_event_id`, scan count and first scan time."""
    scans = batch.filter(F.col("event_type").isin(*EVENT_TYPES)).dropna(
        subset=["shipment_id", "event_ts"]
    )
    updates = _append_unseen_events(store, scans.drop("ingested_at")).selectExpr(
        "shipment_id",
        "event_type AS status",
        "event_ts AS status_ts",
        "leg_id",
        "1L AS events",
        "event_ts AS first_event_ts",
        "event_id AS status_event_id",
    )
    latest = "max(struct(status_ts, status_event_id, status, leg_id))"
    upsert_totals(
        store,
        _STATUS,
        updates,
        status=f"{latest}.status",
        status_ts=f"{latest}.status_ts",
        leg_id=f"{latest}.leg_id",
        events="sum(events)",
        first_event_ts="min(first_event_ts)",
        status_event_id=f"{latest}.status_event_id",
    )


def union_streams(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Union the two streams so they share a checkpoint. Each row has either an `event_id` or a `reading_id`."""
    return events.unionByName(readings, allowMissingColumns=True)


def track_delivery_conditions(store: TableStore, batch: DataFrame) -> None:
    """Upsert the count, minimum and maximum of the leg's readings in the hour before each delivery scan.

    `batch` comes from `union_streams`. Scans and readings can arrive in either order, so each batch computes its new
    deliveries and recomputes previously seen deliveries on legs with new readings.
    """
    is_first_batch = SEEN_EVENTS not in store
    scans = batch.filter("event_type = 'delivered'").dropna(
        subset=["leg_id", "event_ts"]
    )
    deliveries = _append_unseen_events(store, scans.select(*_DELIVERY))
    readings = append_unseen_readings(store, select_celsius_readings(batch))
    if not is_first_batch:
        candidates = _SEEN_EVENTS_TABLE.around(
            store,
            _explode_date_range(readings, "reading_ts", "reading_ts + INTERVAL 1 HOUR"),
        )
        deliveries = materialize(
            deliveries.unionByName(
                filter_by_keys(candidates, readings, "leg_id")
            ).distinct()
        )
        readings = SEEN.around(
            store,
            _explode_date_range(deliveries, "event_ts - INTERVAL 1 HOUR", "event_ts"),
        )
    _DELIVERIES.upsert(store, last_hour_conditions(deliveries, readings))


def last_hour_conditions(deliveries: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the count, minimum and maximum of the leg's Celsius readings in the 60 minutes up to each delivery.

    A 60-minute window spans the end of one clock hour and the start of the next. Backward and forward running
    aggregates within each clock hour cover both parts, avoiding a range join between deliveries and readings.
    """
    hour = MICROSECONDS_PER_HOUR

    def explode_directions(df: DataFrame, time_col: str, hours_back: int) -> DataFrame:
        offset_in_hour = f"pmod(instant, {hour})"
        return df.withColumn(
            "instant", elapsed("1 MICROSECOND", EPOCH, time_col)
        ).selectExpr(
            "*",
            f"""stack(2,
                true, instant - {offset_in_hour}, {offset_in_hour},
                false, instant - {offset_in_hour} - {hours_back * hour}, -{offset_in_hour}
            ) AS (is_forward, clock_hour, position)""",
        )

    window_keys = ["leg_id", "clock_hour", "is_forward"]
    delivery_rows = explode_directions(
        deliveries.select(*_DELIVERY), "event_ts", hours_back=1
    )
    reading_rows = explode_directions(
        readings.select("leg_id", "reading_ts", "temperature_value_c"), "reading_ts", 0
    )
    reading_rows = join_aggregate(
        reading_rows,
        delivery_rows.select(*window_keys).distinct(),
        window_keys,
        "left_semi",
    )
    # Readings have a null event_id, so they sort before a delivery at the same position and count toward it.
    order_cols = [*window_keys[1:], "position", "event_id"]
    return (
        OrderedGroups.of(
            materialize(
                delivery_rows.unionByName(reading_rows, allowMissingColumns=True)
            ),
            "leg_id",
            order_cols,
        )
        .with_running(
            within=window_keys[1:],
            counted=("sum", "int(event_id IS NULL)"),
            lowest=("min", "temperature_value_c"),
            highest=("max", "temperature_value_c"),
        )
        .rows()
        .filter("event_id IS NOT NULL")
        .groupBy(*_DELIVERY)
        .agg(
            F.expr("sum(counted) AS readings"),
            F.expr("min(lowest) AS min_c"),
            F.expr("max(highest) AS max_c"),
        )
    )


def _append_unseen_events(store: TableStore, events: DataFrame) -> DataFrame:
    return _SEEN_EVENTS_TABLE.append_unseen(
        store, events.withColumn("day", F.to_date("event_ts"))
    )


def _explode_date_range(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.selectExpr(f"explode(sequence(to_date({start}), to_date({end}))) AS day")
