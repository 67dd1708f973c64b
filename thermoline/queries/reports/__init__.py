"""Reports on spoilage risk by route, carrier and product, and on the emissions of lower-risk alternatives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thermoline.functions.times import arrived_before
from thermoline.operators import drift, estimates, reports, route_chains, tradeoffs
from thermoline.plans.models import Models
from thermoline.session import run_concurrently
from thermoline.sources.raw import Sources


def risk_by_route_carrier(spark: SparkSession, source: str) -> DataFrame:
    """Rank route and carrier pairs by spoilage risk."""
    models = Models.at(spark, source)
    return reports.risk_by_route_carrier(
        models.shipment_conditions, models.raw["routes"], models.raw["carriers"]
    )


def excursions_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of minutes out of range for each product."""
    models = Models.at(spark, source)
    return reports.excursions_by_product(
        models.shipment_conditions, models.raw["products"]
    )


def approx_excursions_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Compute the approximate median and 90th percentile of minutes out of range for each product."""
    return estimates.approx_excursions_by_product(
        Models.at(spark, source).shipment_conditions
    )


def approx_temperature_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate temperature quantiles per carrier and product."""
    readings = Models.at(spark, source).measured.rows()
    columns = ["product_id", "carrier_id", "temperature_value_c"]
    return estimates.approx_temperature_quantiles(
        drift.compute_and_flag_drift(readings, columns)
    )


def risk_trend(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate spoilage risk by day, week and month."""
    models = Models.at(spark, source)
    return reports.risk_trend(models.shipment_conditions, models.dim_date)


def risk_emissions_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a cube of risk and emissions over route, carrier, product and month."""
    return reports.risk_emissions_cube(Models.at(spark, source).shipment_conditions)


def worst_legs_per_route(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten worst at-risk legs for each route."""
    return reports.worst_legs_per_route(Models.at(spark, source).shipment_conditions)


def new_risk_flags(
    spark: SparkSession, source: str, since: date = date(2024, 4, 1)
) -> DataFrame:
    """Find legs that are at risk now but were not flagged based on the readings ingested before `since`."""
    raw = Sources(spark, source)
    previous_raw = {
        **raw,
        "sensor_readings": raw["sensor_readings"].filter(arrived_before(since)),
    }
    current, previous = run_concurrently(
        spark,
        lambda: Models(raw).shipment_conditions,
        lambda: Models(previous_raw).shipment_conditions,
    )
    return reports.new_risk_flags(current, previous)


def shipment_risk_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each shipment's risk status, first at-risk leg and emissions."""
    return reports.shipment_risk_summary(Models.at(spark, source).shipment_conditions)


def spoilage_cost(spark: SparkSession, source: str) -> DataFrame:
    """Report the value of goods at risk and the emissions for each shipment."""
    return reports.spoilage_cost(
        shipment_risk_summary(spark, source), Sources(spark, source)["shipment_values"]
    )


def route_tradeoff(spark: SparkSession, source: str) -> DataFrame:
    """Compare spoilage risk and emissions for each route."""
    models = Models.at(spark, source)
    return tradeoffs.route_tradeoff(models.shipment_conditions, models.raw["routes"])


def safer_alternatives(spark: SparkSession, source: str) -> DataFrame:
    """Find the safest alternative carrier for each route and carrier pair, with the emissions cost of switching."""
    models = Models.at(spark, source)
    return tradeoffs.safer_alternatives(
        models.shipment_conditions, models.raw["routes"], models.raw["carriers"]
    )


def lane_tradeoff_frontier(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Pareto frontier of risk and emissions for each origin-destination pair."""
    models = Models.at(spark, source)
    return tradeoffs.lane_tradeoff_frontier(
        models.shipment_conditions, models.raw["routes"], models.raw["carriers"]
    )


def safest_route_chains(spark: SparkSession, source: str) -> DataFrame:
    """Find the lowest-risk chain of routes for each origin-destination pair."""
    links = route_chains.build_route_links(
        route_tradeoff(spark, source), Sources(spark, source)["routes"]
    )
    return route_chains.safest_route_chains(links)
