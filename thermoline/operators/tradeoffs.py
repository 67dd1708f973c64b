"""Trade-offs between spoilage risk and emissions across routes and carriers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.times import MICROSECONDS_PER_HOUR, elapsed
from thermoline.functions.verdicts import (
    VERDICT_COUNTS,
    risk_rate,
    sum_columns,
    verdict_count_aggs,
)
from thermoline.operators.reports import route_carrier_rates


def route_tradeoff(fact: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute each route's risk rate and its total, per-shipment and per-kilometre emissions."""
    shipment_totals = fact.groupBy("route_id", "shipment_id").agg(
        *verdict_count_aggs(),
        F.expr("sum(estimated_emissions_kg) AS total_emissions_kg"),
        F.expr(
            "sum(nvl2(estimated_emissions_kg, planned_distance_km, NULL)) AS emitting_km"
        ),
    )
    return (
        shipment_totals.groupBy("route_id")
        .agg(
            F.expr("count(*) AS shipments"),
            F.expr("count(total_emissions_kg) AS emitting_shipments"),
            *sum_columns(*VERDICT_COUNTS, "total_emissions_kg", "emitting_km"),
        )
        .join(routes, "route_id", "left")
        .select(
            "route_id",
            "transport_mode",
            "shipments",
            *VERDICT_COUNTS,
            risk_rate(),
            "total_emissions_kg",
            F.expr(
                "try_divide(total_emissions_kg, emitting_shipments) AS emissions_kg_per_shipment"
            ),
            F.expr(
                "try_divide(total_emissions_kg, emitting_km) AS emissions_kg_per_km"
            ),
        )
    )


def safer_alternatives(
    fact: DataFrame, routes: DataFrame, carriers: DataFrame
) -> DataFrame:
    """For each valid route-carrier pair, find the route's lowest-risk carrier and its additional emissions per km.

    The alternative columns are null unless that carrier has a strictly lower risk rate.
    """
    sort_key = "struct(risk_rate, kg_per_km IS NULL, kg_per_km, carrier_id)"
    return (
        _filter_valid_pairs(route_carrier_rates(fact), routes, carriers)
        .withColumn(
            "safest", F.expr(f"min({sort_key})").over(Window.partitionBy("route_id"))
        )
        .withColumn("safer", F.expr("IF(safest.risk_rate < risk_rate, safest, NULL)"))
        .selectExpr(
            "route_id",
            "carrier_id",
            "risk_rate",
            "safer.carrier_id AS alternative_carrier_id",
            "safer.risk_rate AS alternative_risk_rate",
            "safer.kg_per_km - kg_per_km AS extra_kg_per_km",
        )
    )


def lane_tradeoff_frontier(
    fact: DataFrame, routes: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Compute each route-carrier pair's speed and flag those on their lane's risk-emissions Pareto frontier."""
    has_speed_inputs = "leg_end_ts > leg_start_ts AND planned_distance_km IS NOT NULL"
    pairs = (
        fact.withColumn(
            "hours",
            elapsed("1 MICROSECOND", "leg_start_ts", "leg_end_ts")
            / MICROSECONDS_PER_HOUR,
        )
        .groupBy("route_id", "carrier_id")
        .agg(
            *verdict_count_aggs(),
            F.expr(
                f"sum(planned_distance_km) FILTER (WHERE {has_speed_inputs}) AS timed_km"
            ),
            F.expr(f"sum(hours) FILTER (WHERE {has_speed_inputs}) AS timed_hours"),
        )
        .select("*", risk_rate())
    )
    # A pair is Pareto-optimal if and only if it minimizes (emissions, risk) among pairs with equal or lower risk.
    sort_key = F.struct("trip_emissions_kg", "risk_rate")
    lane_window = Window.partitionBy("origin", "destination").orderBy("risk_rate")
    return (
        _filter_valid_pairs(pairs, routes, carriers)
        .withColumn("trip_emissions_kg", F.expr("round(distance_km * kg_per_km, 6)"))
        .dropna(subset=["origin", "destination", "trip_emissions_kg"])
        .withColumn("on_frontier", F.min(sort_key).over(lane_window) == sort_key)
        .selectExpr(
            "route_id",
            "carrier_id",
            "origin",
            "destination",
            "risk_rate",
            "trip_emissions_kg",
            "timed_km / timed_hours AS speed_kmh",
            "on_frontier",
        )
    )


def _filter_valid_pairs(
    pairs: DataFrame, routes: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Inner join pairs with a non-null risk rate to routes and carriers. Master data bounds the row count."""
    emission_factors = carriers.selectExpr(
        "carrier_id", "emissions_factor_kg_co2_per_km AS kg_per_km"
    )
    return (
        pairs.filter("risk_rate IS NOT NULL")
        .join(routes, "route_id")
        .join(emission_factors, "carrier_id")
    )
