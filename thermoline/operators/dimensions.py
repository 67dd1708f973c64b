"""The four dimension tables of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.schemas import RAW_SCHEMAS, UNKNOWN

UNKNOWN_PRODUCT_NAME = "Unknown product"

# Column values for the unknown members. All other columns are null.
_UNKNOWN_MEMBER = {
    "product_id": UNKNOWN,
    "product_name": UNKNOWN_PRODUCT_NAME,
    "route_id": UNKNOWN,
}


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension, adding an unknown member with no safe range for shipments without a product."""
    return products.union(_unknown_member(products))


def dim_route(routes: DataFrame) -> DataFrame:
    """Build the route dimension, adding an unknown member for shipments without a route."""
    return routes.union(_unknown_member(routes))


def dim_carrier(carriers: DataFrame) -> DataFrame:
    """Build the carrier dimension. Every shipment requires a carrier, so there is no unknown member."""
    return carriers.select(*RAW_SCHEMAS["carriers"].names)


def dim_date(shipments: DataFrame, legs: DataFrame) -> DataFrame:
    """Build the date dimension from the first ship date to the last leg's end. `day_of_week` is 1 (Sunday) to 7."""
    start_dates = shipments.selectExpr("ship_date AS first_day")
    end_dates = legs.selectExpr("to_date(leg_end_ts) AS last_day")
    return (
        start_dates.unionByName(end_dates, allowMissingColumns=True)
        .selectExpr("min(first_day) AS first_day", "max(last_day) AS last_day")
        .selectExpr(
            "explode(IF(first_day <= last_day, sequence(first_day, last_day), NULL)) AS date_day"
        )
        .selectExpr(
            "date_day",
            "bigint(year(date_day)) AS year",
            "bigint(month(date_day)) AS month",
            "bigint(day(date_day)) AS day_of_month",
            "bigint(dayofweek(date_day)) AS day_of_week",
            "date_format(date_day, 'EEEE') AS day_name",
            "date_format(date_day, 'MMMM') AS month_name",
            "weekday(date_day) >= 5 AS is_weekend",
        )
    )


def exclude_unknown_member(dimension: DataFrame) -> DataFrame:
    """Remove the unknown member from the product or route dimension."""
    return dimension.exceptAll(_unknown_member(dimension))


def _unknown_member(dimension: DataFrame) -> DataFrame:
    values = (
        F.lit(_UNKNOWN_MEMBER.get(field.name)).cast(field.dataType)
        for field in dimension.schema
    )
    return dimension.sparkSession.range(1, numPartitions=1).select(*values)
