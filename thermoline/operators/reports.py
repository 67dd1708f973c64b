"""Spoilage risk reports that aggregate the fact table by route, carrier, product, period and shipment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.times import explode_periods
from thermoline.functions.verdicts import (
    VERDICT_COUNTS,
    risk_rate,
    sum_columns,
    verdict_count_aggs,
)
from thermoline.operators.dimensions import UNKNOWN_PRODUCT_NAME
from thermoline.schemas import UNKNOWN

_SHIPMENT_COLUMNS = ("shipment_id", "product_id", "route_id", "carrier_id", "ship_date")


def route_carrier_rates(fact: DataFrame) -> DataFrame:
    """Compute leg counts by risk status and the risk rate for each route-carrier pair."""
    return (
        fact.groupBy("route_id", "carrier_id")
        .agg(*verdict_count_aggs())
        .select("*", risk_rate())
    )


def filter_scored_legs(fact: DataFrame) -> DataFrame:
    """Return legs where both the risk flag and minutes out of range are non-null."""
    return fact.filter(
        "spoilage_risk_flag IS NOT NULL AND minutes_out_of_range IS NOT NULL"
    )


def risk_by_route_carrier(
    fact: DataFrame, routes: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Rank route-carrier pairs by descending risk rate and join their route and carrier attributes."""
    return (
        _with_risk_rank(
            route_carrier_rates(fact).withColumn("ranking", F.lit("pairs")), "ranking"
        )
        .join(routes, "route_id", "left")
        .join(carriers, "carrier_id", "left")
        .selectExpr(
            "route_id",
            "carrier_id",
            "origin",
            "destination",
            "transport_mode",
            "carrier_name",
            *VERDICT_COUNTS,
            "risk_rate",
            "risk_rank",
        )
    )


def risk_overview(fact: DataFrame) -> DataFrame:
    """Compute risk, emissions and rank for every route, carrier and product in a single fact table scan."""
    member_metrics = (
        fact.selectExpr(
            "stack(3, 'route', route_id, 'carrier', carrier_id, 'product', product_id) AS (dimension, member_id)",
            "spoilage_risk_flag",
            "estimated_emissions_kg",
        )
        .groupBy("dimension", "member_id")
        .agg(
            *verdict_count_aggs(),
            F.expr("sum(estimated_emissions_kg) AS total_emissions_kg"),
        )
        .select(
            "dimension", "member_id", *VERDICT_COUNTS, risk_rate(), "total_emissions_kg"
        )
    )
    return _with_risk_rank(member_metrics, "dimension")


def excursions_by_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute exact summary statistics of minutes out of range per product."""
    # `percentile` keeps one counter per distinct value, and whole minutes have low cardinality at any leg count.
    product_stats = (
        filter_scored_legs(fact)
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS legs"),
            F.expr("avg(minutes_out_of_range) AS mean_minutes"),
            F.expr("percentile(minutes_out_of_range, array(0.5D, 0.9D)) AS quantiles"),
            F.expr("max(minutes_out_of_range) AS max_minutes"),
        )
    )
    product_names = products.selectExpr(
        "product_id", "product_name", "true AS is_listed"
    )
    return product_stats.join(product_names, "product_id", "left").selectExpr(
        "product_id",
        f"IF(is_listed IS NULL AND product_id = '{UNKNOWN}', '{UNKNOWN_PRODUCT_NAME}', product_name) AS product_name",
        "legs",
        "mean_minutes",
        "quantiles[0] AS median_minutes",
        "quantiles[1] AS p90_minutes",
        "max_minutes",
    )


def risk_trend(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate risk by ship day, week and month, including calendar periods with no shipments."""
    daily_counts = fact.groupBy(F.expr("ship_date AS date_day")).agg(
        *verdict_count_aggs()
    )
    return (
        calendar.join(daily_counts, "date_day", "left")
        .fillna(0, list(VERDICT_COUNTS))
        .select(explode_periods("date_day"), *VERDICT_COUNTS)
        .groupBy("grain", "period_start")
        .agg(*sum_columns(*VERDICT_COUNTS))
        .select("*", risk_rate())
    )


def risk_emissions_cube(fact: DataFrame) -> DataFrame:
    """Cube risk and emissions by route, carrier, product and month, with the grouping ID in `rolled_up`.

    Each shipment belongs to exactly one group at the finest grain, so shipment counts are additive like the other
    measures. Pre-aggregating to that grain avoids expanding every leg into the 16 grouping sets.
    """
    dimensions = ("route_id", "carrier_id", "product_id", "ship_month")
    count_columns = ("shipments", *VERDICT_COUNTS)
    return (
        fact.withColumn("ship_month", F.trunc("ship_date", "month"))
        .groupBy(*dimensions)
        .agg(
            F.expr("count(DISTINCT shipment_id) AS shipments"),
            *verdict_count_aggs(),
            F.expr("sum(estimated_emissions_kg) AS total_emissions_kg"),
        )
        .cube(*dimensions)
        .agg(
            F.expr("grouping_id() AS rolled_up"),
            *sum_columns(*count_columns, "total_emissions_kg"),
        )
        .select(
            "rolled_up", *dimensions, *count_columns, risk_rate(), "total_emissions_kg"
        )
    )


def worst_legs_per_route(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N at-risk legs per route by minutes out of range."""
    # Spark applies the row_number limit within each input partition first, so a high-volume route shuffles few rows.
    route_window = Window.partitionBy("route_id").orderBy(
        F.desc("minutes_out_of_range"), "leg_id"
    )
    return (
        fact.filter("spoilage_risk_flag")
        .withColumn("leg_rank", F.row_number().over(route_window))
        .filter(f"leg_rank <= {top_n}")
        .selectExpr(
            "route_id",
            "bigint(leg_rank) AS leg_rank",
            "leg_id",
            "shipment_id",
            "carrier_id",
            "product_id",
            "minutes_out_of_range",
            "max_temp_deviation_c",
        )
    )


def new_risk_flags(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return legs that are at risk in the current fact table but were unflagged or absent in the previous one."""
    previous_scores = previous.selectExpr(
        "leg_id",
        "spoilage_risk_flag AS previous_risk_flag",
        "minutes_out_of_range AS previous_minutes",
    )
    return (
        current.filter("spoilage_risk_flag")
        .select(
            "leg_id",
            "shipment_id",
            "product_id",
            "route_id",
            "carrier_id",
            "minutes_out_of_range",
        )
        .join(previous_scores, "leg_id", "left")
        .filter("previous_risk_flag IS NOT TRUE")
    )


def shipment_risk_summary(fact: DataFrame) -> DataFrame:
    """Roll up leg scores to one row per shipment.

    The risk flag is true if any leg is at risk, false if all legs are scored and none is at risk, and null otherwise.
    """
    leg_sort_key = "struct(leg_sequence IS NULL, leg_sequence, leg_id)"
    return fact.groupBy(*_SHIPMENT_COLUMNS).agg(
        *verdict_count_aggs(),
        F.expr("sum(minutes_out_of_range) AS minutes_out_of_range"),
        F.expr("max(max_temp_deviation_c) AS max_temp_deviation_c"),
        F.expr("sum(estimated_emissions_kg) AS estimated_emissions_kg"),
        F.expr(
            "CASE WHEN any(spoilage_risk_flag) THEN true WHEN every(spoilage_risk_flag IS NOT NULL) THEN false END"
            " AS shipment_risk_flag"
        ),
        F.expr(
            f"min(IF(spoilage_risk_flag, {leg_sort_key}, NULL)).leg_id AS first_risk_leg_id"
        ),
    )


def spoilage_cost(summary: DataFrame, declared_values: DataFrame) -> DataFrame:
    """Estimate the loss per shipment: the full declared value if at risk, zero if not, and null if unscoreable."""
    return summary.join(declared_values, "shipment_id", "left").selectExpr(
        "shipment_id",
        "route_id",
        "carrier_id",
        "shipment_risk_flag",
        "declared_value_cents",
        "CASE shipment_risk_flag WHEN true THEN declared_value_cents WHEN false THEN 0 END AS estimated_loss_cents",
        "estimated_emissions_kg",
    )


def _with_risk_rank(df: DataFrame, partition_column: str) -> DataFrame:
    """Add a dense rank by descending `risk_rate` within `partition_column`. Master data bounds the window size."""
    rank = F.dense_rank().over(
        Window.partitionBy(partition_column).orderBy(F.desc("risk_rate"))
    )
    return df.withColumn(
        "risk_rank", F.when(F.isnotnull("risk_rate"), rank.cast("bigint"))
    )
