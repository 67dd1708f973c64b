"""Completeness and continuity audits for each shipment's sequence of legs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.times import elapsed
from thermoline.operators.ordered_groups import OrderedGroups


def audit_leg_chains(
    shipments: DataFrame, legs: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return leg sequence completeness, gap and overlap durations, and distances for each shipment.

    A sequence is complete if its legs are numbered consecutively from 1 and only the last is marked final.
    """
    legs = legs.filter("shipment_id IS NOT NULL")
    chain_stats = legs.groupBy("shipment_id").agg(
        F.expr("count(*) AS legs"),
        F.expr("sum(planned_distance_km) AS planned_km"),
        F.expr(
            """count(DISTINCT leg_sequence) = count(*) AND min(leg_sequence) = 1 AND max(leg_sequence) = count(*)
               AND count(is_final_leg) = count(*) AND min(IF(is_final_leg, leg_sequence, NULL)) = count(*)
               AS is_complete"""
        ),
    )
    return (
        shipments.join(
            routes.selectExpr("route_id", "distance_km AS route_km"), "route_id", "left"
        )
        .join(chain_stats, "shipment_id", "left")
        .join(_compute_coverage(legs), "shipment_id", "left")
        .selectExpr(
            "shipment_id",
            "nvl(legs, 0) AS legs",
            "is_complete IS TRUE AS is_complete",
            "gap_seconds",
            "overlap_seconds",
            "planned_km",
            "route_km",
        )
    )


def _compute_coverage(legs: DataFrame) -> DataFrame:
    """Compute gap and overlap seconds per shipment, using a sweep-line count of active legs to avoid a self-join."""
    endpoints = legs.filter("leg_end_ts > leg_start_ts").selectExpr(
        "shipment_id", "stack(2, leg_start_ts, 1, leg_end_ts, -1) AS (moment, change)"
    )
    return (
        OrderedGroups.of(endpoints, "shipment_id", ["moment"])
        .with_running(
            include_current=False, under_way=("sum", "change"), since=("max", "moment")
        )
        .rows()
        .withColumn("span", elapsed("1 MICROSECOND", "since", "moment"))
        .groupBy("shipment_id")
        .agg(
            F.expr("sum(IF(under_way = 0, span, 0)) div 1000000 AS gap_seconds"),
            F.expr("sum(IF(under_way > 1, span, 0)) div 1000000 AS overlap_seconds"),
        )
    )
