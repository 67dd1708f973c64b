"""Validate the star schema against the raw tables and ground-truth cold chain breaks."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.operators.drift import drift_status_columns, detect_device_drift
from thermoline.operators.profiling import profile_volumes
from thermoline.operators.relational import Tables, join_aggregate
from thermoline.operators.scoring import excursion_aggregates, spoilage_risk
from thermoline.rules import DEFAULT_RULES, Rules

SWEEP_THRESHOLDS = (0, 15, 30, 45, 60, 90, 120, 240)
SWEEP_DRIFT_LIMITS = (0.5, 1.0, 1.5, 2.0, 3.0, 4.0)


def risk_distribution(fact: DataFrame) -> DataFrame:
    """Count legs by risk flag, with unscoreable legs in a separate null group."""
    return fact.groupBy("spoilage_risk_flag").agg(F.expr("count(*) AS legs"))


def risk_vs_ground_truth(fact: DataFrame) -> DataFrame:
    """Build a confusion matrix with each cell's share of all legs and of scoreable legs for its ground-truth label."""
    confusion_matrix = fact.groupBy("has_cold_chain_break", "spoilage_risk_flag").agg(
        F.expr("count(*) AS legs"),
        F.expr("nullif(count(spoilage_risk_flag), 0) AS scoreable"),
    )
    label_window = Window.partitionBy("has_cold_chain_break")
    return confusion_matrix.withColumns(
        {
            "share_of_label": F.try_divide("legs", F.sum("legs").over(label_window)),
            "share_of_scoreable": F.try_divide(
                "scoreable", F.sum("scoreable").over(label_window)
            ),
        }
    ).drop("scoreable")


def risk_threshold_sweep(
    fact: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute classification metrics for scoreable legs at each threshold in a single fact table scan."""

    def build_counts_expr(threshold: int) -> str:
        is_flagged = f"(minutes_out_of_range > {threshold}) IS TRUE"
        return f"""struct(
            {threshold}L AS threshold_minutes,
            count(*) AS scoreable_legs,
            count_if({is_flagged}) AS at_risk_legs,
            count_if({is_flagged} AND has_cold_chain_break) AS true_positives,
            count_if({is_flagged} AND NOT has_cold_chain_break) AS false_positives,
            count_if(NOT ({is_flagged}) AND has_cold_chain_break) AS false_negatives
        )"""

    return (
        fact.filter("spoilage_risk_flag IS NOT NULL")
        .selectExpr(
            f"array({', '.join(map(build_counts_expr, thresholds))}) AS outcomes"
        )
        .selectExpr("inline(outcomes)")
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
            "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
        )
    )


def drift_limit_sweep(
    totals: DataFrame,
    context: DataFrame,
    limits: Sequence[float] = SWEEP_DRIFT_LIMITS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rescore all legs in `context` from their `device_leg_totals` at each drift limit and count the outcomes.

    A low limit flags healthy devices and leaves their legs unscoreable; a high limit lets biased devices produce
    false positives.
    """
    drift_flags = [
        drift_status_columns(replace(rules, drift_limit_c=limit))["is_drift_flagged"]
        for limit in limits
    ]
    devices = detect_device_drift(totals).select(
        "device_id", F.array(*drift_flags).alias("verdicts")
    )
    return (
        join_aggregate(totals, devices, "device_id")
        .join(context.select("leg_id", "has_cold_chain_break"), "leg_id", "right")
        .select(
            "*",
            F.posexplode(F.lit(list(map(float, limits)))).alias(
                "limit_no", "drift_limit_c"
            ),
        )
        .withColumn("is_drift_flagged", F.expr("verdicts[limit_no] IS TRUE"))
        .groupBy("leg_id", "has_cold_chain_break", "drift_limit_c")
        .agg(*excursion_aggregates())
        .transform(spoilage_risk, rules)
        .groupBy("drift_limit_c")
        .agg(
            F.expr("count_if(spoilage_risk_flag IS NULL) AS unscoreable_legs"),
            F.expr("count_if(spoilage_risk_flag) AS at_risk_legs"),
            F.expr(
                "count_if(spoilage_risk_flag AND has_cold_chain_break) AS true_positives"
            ),
            F.expr(
                "count_if(spoilage_risk_flag AND NOT has_cold_chain_break) AS false_positives"
            ),
        )
    )


def missed_breaks(
    context: DataFrame, excursions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return legs with a known cold chain break that are not flagged as at risk, and the reason each was missed."""
    legs_with_breaks = context.filter("has_cold_chain_break").join(
        excursions, "leg_id", "left"
    )
    return (
        spoilage_risk(legs_with_breaks, replace(rules, unknown_range_unscoreable=True))
        .filter("spoilage_risk_flag IS NOT TRUE")
        .selectExpr(
            "leg_id",
            "shipment_id",
            "product_id",
            "minutes_out_of_range",
            "max_temp_deviation_c",
            "nvl(unscoreable_reason, IF(max_temp_deviation_c > 0, 'too_short', 'stayed_in_range')) AS miss_reason",
        )
    )


def reconcile_star(raw: Tables, gold: Tables) -> DataFrame:
    """Run five row count checks that reconcile the star schema with the raw tables."""
    tables = {
        **{
            name: raw[name]
            for name in ("shipment_legs", "products", "routes", "carriers")
        },
        **{
            name: gold[name]
            for name in (
                "shipment_conditions",
                "dim_product",
                "dim_route",
                "dim_carrier",
            )
        },
        "negative_minutes": gold["shipment_conditions"].filter(
            "minutes_out_of_range < 0"
        ),
    }
    return (
        profile_volumes(tables)
        .selectExpr(
            *(
                f"max(n_rows) FILTER (WHERE table_name = '{name}') AS {name}"
                for name in tables
            )
        )
        .selectExpr("""stack(5,
                'fact_rows', shipment_legs, shipment_conditions,
                'product_rows', products + 1, dim_product,
                'route_rows', routes + 1, dim_route,
                'carrier_rows', carriers, dim_carrier,
                'negative_minutes', 0L, negative_minutes
            ) AS (rule, expected, actual)""")
        .withColumn("passed", F.expr("expected = actual"))
    )
