"""Sequencing and lifecycle audits for shipment scan events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.times import elapsed
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.sources.scratch import materialize

# Event types of a complete shipment lifecycle, in order.
EVENT_TYPES = ("picked_up", "arrived_checkpoint", "delivered")


def sequence_events(events: DataFrame) -> DataFrame:
    """Number each shipment's events from 1 by event time, regardless of ingestion time. No rows are removed."""
    timelines = OrderedGroups.of(events, "shipment_id", ["event_ts", "event_id"])
    return timelines.with_running(event_sequence=("sum", "1")).rows()


def event_lifecycle_audit(
    shipments: DataFrame, legs: DataFrame, events: DataFrame
) -> DataFrame:
    """Return event counts by type, completeness and out-of-order flags, and transit time for each shipment."""
    leg_counts = legs.groupBy("shipment_id").agg(F.expr("count(*) AS legs"))
    return (
        shipments.select("shipment_id")
        .join(leg_counts, "shipment_id", "left")
        .join(_aggregate_shipment_events(events), "shipment_id", "left")
        .fillna(0, ["legs", "events", "pickups", "checkpoints", "deliveries"])
        .selectExpr(
            "shipment_id",
            "legs",
            "pickups",
            "checkpoints",
            "deliveries",
            "events - pickups - checkpoints - deliveries AS other_events",
            "pickups = 1 AND deliveries = 1 AND checkpoints = legs - 1 AS is_complete",
            "was_overtaken IS TRUE AS arrived_out_of_order",
            "transit_minutes",
        )
    )


def readings_after_delivery(
    events: DataFrame, legs: DataFrame, deduped_readings: OrderedGroups
) -> DataFrame:
    """Count in-transit, late-arriving and post-delivery readings for each delivered shipment.

    Late-arriving readings were taken in transit but ingested after the delivery event, so a decision made at delivery
    would have missed them.
    """
    deliveries = materialize(
        events.filter("event_type = 'delivered'")
        .dropna(subset=["shipment_id", "event_ts", "ingested_at"])
        .groupBy("shipment_id")
        .agg(F.expr("min(struct(event_ts, event_id, ingested_at)) AS scan"))
        .selectExpr(
            "shipment_id",
            "scan.event_ts AS delivered_ts",
            "scan.ingested_at AS delivery_ingested_at",
        )
    )
    count_conditions = {
        "transit_readings": "reading_ts <= delivered_ts",
        "late_readings": "reading_ts <= delivered_ts AND ingested_at > delivery_ingested_at",
        "post_delivery_readings": "reading_ts > delivered_ts",
    }
    reading_counts = (
        deduped_readings.join(
            legs.select("leg_id", "shipment_id").join(deliveries, "shipment_id")
        )
        .rows()
        .groupBy("shipment_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    return deliveries.join(reading_counts, "shipment_id", "left").fillna(
        0, list(count_conditions)
    )


def _aggregate_shipment_events(events: DataFrame) -> DataFrame:
    # This sort order makes duplicates adjacent. An event arrived out of order if its ingestion time is earlier than
    # the running maximum.
    timelines = (
        OrderedGroups.of(
            events.dropna(subset="shipment_id"),
            "shipment_id",
            ["event_ts", "ingested_at", "event_id"],
        )
        .with_previous("event_id", "prev_event_id")
        .with_running(latest_arrival=("max", "IF(event_ts IS NULL, NULL, ingested_at)"))
    )
    return (
        timelines.rows()
        .filter("event_id IS DISTINCT FROM prev_event_id")
        .groupBy("shipment_id")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(event_type = 'picked_up') AS pickups"),
            F.expr("count_if(event_type = 'arrived_checkpoint') AS checkpoints"),
            F.expr("count_if(event_type = 'delivered') AS deliveries"),
            F.expr(
                "bool_or(event_ts IS NOT NULL AND ingested_at < latest_arrival) AS was_overtaken"
            ),
            elapsed(
                "1 MINUTE",
                "min(event_ts) FILTER (WHERE event_type = 'picked_up')",
                "min(event_ts) FILTER (WHERE event_type = 'delivered')",
            ).alias("transit_minutes"),
        )
    )
