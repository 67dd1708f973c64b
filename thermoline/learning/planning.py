"""Predict shipment risk and leg duration from features available before dispatch."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.functions.times import elapsed
from thermoline.learning.linear import hash_features, with_prediction, with_probability
from thermoline.sources.scratch import materialize

# Defaults for imputing missing values. They are also used to center numeric features near zero.
_TYPICAL_KM = 500
_TYPICAL_RANGE_WIDTH_C = 5
_TYPICAL_LEGS_PER_ROUTE = 2
# A distance greater than the Earth's circumference is a data error.
_MAX_DISTANCE_KM = 40_000

_TRANSPORT_FEATURES = ["route_id", "carrier_id", "mode", "fuel_type"]


def learn_dispatch_risk(
    summary_df: DataFrame,
    products_df: DataFrame,
    routes_df: DataFrame,
    carriers_df: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on the risk flags of shipments before `cutoff` and predict the risk probability of those on or after it."""
    range_width_sql = "safe_temp_max_c - safe_temp_min_c"
    shipments_df = materialize(
        _with_transport(summary_df, routes_df, carriers_df)
        .join(products_df, "product_id", "left")
        .selectExpr(
            "shipment_id",
            "ship_date",
            "shipment_risk_flag AS label",
            "product_id",
            *_TRANSPORT_FEATURES,
            "weekday(ship_date) >= 5 AS is_weekend",
            f"{range_width_sql} IS NOT NULL AS has_range",
            f"tanh(nvl({range_width_sql}, {_TYPICAL_RANGE_WIDTH_C}) / {_TYPICAL_RANGE_WIDTH_C} - 1) AS range_width",
            f"ln(nvl({_valid_distance_sql('distance_km')}, {_TYPICAL_KM}) / {_TYPICAL_KM}) AS distance",
        )
    )
    train_df, holdout_df = _split_by_cutoff(
        hash_features(shipments_df, shipments_df.columns[3:]), cutoff
    )
    holdout_df = holdout_df.withColumnRenamed("label", "shipment_risk_flag")
    predictions_df = with_probability(
        train_df, holdout_df, "risk_probability", penalty=5
    )
    return predictions_df.select(
        "shipment_id", "shipment_risk_flag", "risk_probability"
    )


def learn_leg_duration(
    context_df: DataFrame, routes_df: DataFrame, carriers_df: DataFrame, cutoff: date
) -> DataFrame:
    """Train on legs shipped before `cutoff` and predict the duration in minutes of those shipped on or after it.

    The target is log minutes per kilometre, so mode, route and carrier have multiplicative effects on the pace.
    """
    km_sql = (
        f"coalesce({_valid_distance_sql('planned_distance_km')},"
        f" {_valid_distance_sql('distance_km')} / {_TYPICAL_LEGS_PER_ROUTE}, {_TYPICAL_KM})"
    )
    minutes = F.when(
        F.expr("leg_end_ts > leg_start_ts"),
        elapsed("1 MINUTE", "leg_start_ts", "leg_end_ts"),
    )
    legs_df = materialize(
        _with_transport(context_df, routes_df, carriers_df)
        .withColumns({"actual_minutes": minutes, "km": F.expr(km_sql)})
        .selectExpr(
            "leg_id",
            "ship_date",
            "actual_minutes",
            "km",
            "ln((actual_minutes + 0.5D) / km) AS label",
            *_TRANSPORT_FEATURES,
            f"ln(km / {_TYPICAL_KM}) AS distance",
        )
    )
    train_df, holdout_df = _split_by_cutoff(
        hash_features(legs_df, [*_TRANSPORT_FEATURES, "distance"]), cutoff
    )
    predictions_df = with_prediction(train_df, holdout_df, "log_pace", penalty=1)
    return predictions_df.selectExpr(
        "leg_id", "actual_minutes", "km * exp(log_pace) AS predicted_minutes"
    )


def _with_transport(
    df: DataFrame, routes_df: DataFrame, carriers_df: DataFrame
) -> DataFrame:
    joined_df = df.join(routes_df, "route_id", "left").join(
        carriers_df, "carrier_id", "left"
    )
    return joined_df.withColumn("mode", F.expr("lower(trim(transport_mode))"))


def _valid_distance_sql(distance_col: str) -> str:
    return (
        f"IF({distance_col} BETWEEN 0.1 AND {_MAX_DISTANCE_KM}, {distance_col}, NULL)"
    )


def _split_by_cutoff(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    return df.filter(f"ship_date < DATE '{cutoff}'"), df.filter(
        f"ship_date >= DATE '{cutoff}'"
    )
