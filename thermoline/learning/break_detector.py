"""Cold-chain break detection from a leg's sensor readings."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.learning.linear import with_probability
from thermoline.operators.ordered_groups import OrderedGroups
from thermoline.sources.scratch import materialize

# Cargo temperature cannot differ this much from both adjacent readings, so such a spike is likely an error code.
_SPIKE_C = 25
# Clip temperature features at this many degrees: a failure is already evident, and larger values add no signal.
_SATURATION_C = 12


def _scale_degrees_sql(agg_sql: str) -> str:
    return f"greatest(-1D, least(1D, nvl({agg_sql}, 0) / {_SATURATION_C}))"


# Features aggregated per leg and device. The first three do not depend on device bias or a known safe range.
# `steady_c` is null for spikes, which are counted separately.
_FEATURES = {
    "scatter": _scale_degrees_sql("stddev_pop(steady_c)"),
    "swing": _scale_degrees_sql("max(steady_c) - min(steady_c)"),
    "peak": _scale_degrees_sql("max(steady_c) - avg(steady_c)"),
    "top_offset": _scale_degrees_sql(
        "max(nvl2(steady_c, deviation_from_midpoint_c, NULL))"
    ),
    "mean_offset": _scale_degrees_sql(
        "avg(nvl2(steady_c, deviation_from_midpoint_c, NULL))"
    ),
    "warm_readings": "log1p(count_if(steady_c > safe_temp_max_c + 1))",
    "hot_readings": "log1p(count_if(steady_c > safe_temp_max_c + 3))",
    "spikes": "log1p(count_if(steady_c IS NULL))",
    "all_readings": "log1p(count(*))",
    "has_range": "double(count(deviation_from_midpoint_c) > 0)",
    "has_readings": "double(count(*) > 0)",
}


def build_leg_features(leg_context_df: DataFrame, readings: OrderedGroups) -> DataFrame:
    """Return each leg's label and the maximum of each feature across its devices; features are 0 without readings."""
    min_jump_sql = (
        "least(abs(temperature_value_c - before_c), abs(temperature_value_c - after_c))"
    )
    features_df = (
        readings.filter("temperature_value IS NOT NULL")
        .with_previous("temperature_value_c", "before_c", within=["device_id"])
        .with_next("temperature_value_c", "after_c", within=["device_id"])
        .rows()
        .withColumn(
            "steady_c",
            F.expr(f"IF({min_jump_sql} > {_SPIKE_C}, NULL, temperature_value_c)"),
        )
        .groupBy("leg_id", "device_id")
        .agg(*(F.expr(f"{agg_sql} AS {name}") for name, agg_sql in _FEATURES.items()))
        .groupBy("leg_id")
        .agg(*(F.expr(f"max({name}) AS {name}") for name in _FEATURES))
    )
    legs_df = leg_context_df.selectExpr(
        "leg_id", "ship_date", "has_cold_chain_break AS label"
    )
    return legs_df.join(features_df, "leg_id", "left").fillna(0.0, list(_FEATURES))


def learn_break_detector(
    leg_context_df: DataFrame, readings: OrderedGroups, cutoff: date
) -> DataFrame:
    """Train on labelled legs shipped before `cutoff` and predict break probability for legs shipped on or after it."""
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    features_df = assembler.transform(
        materialize(build_leg_features(leg_context_df, readings))
    )
    holdout_df = features_df.filter(f"ship_date >= DATE '{cutoff}'").withColumnRenamed(
        "label", "has_cold_chain_break"
    )
    scored_df = with_probability(
        features_df.filter(f"ship_date < DATE '{cutoff}'"),
        holdout_df,
        "break_probability",
        penalty=0.05,
    )
    return scored_df.select("leg_id", "has_cold_chain_break", "break_probability")
