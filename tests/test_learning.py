"""Tests that the ML models beat naive baselines on a time-based holdout set without label leakage."""

import math
from datetime import date
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, fetch_sql_rows
from thermoline import Models
from thermoline.learning.break_detector import learn_break_detector
from thermoline.learning.planning import learn_dispatch_risk, learn_leg_duration
from thermoline.operators.reports import shipment_risk_summary
from thermoline.queries import catalog, learned

CUTOFF = date(2024, 4, 1)
HOLDOUT_FILTER = f"ship_date >= DATE '{CUTOFF}'"


def compute_roc_auc(rows):
    """Return ROC AUC: the fraction of positive-negative pairs where the positive scores higher. Ties count as half."""
    positives, negatives = (
        [score for _, label, score in rows if label is target]
        for target in (True, False)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def override_holdout_column(df, column, value_expr):
    return df.withColumn(
        column, F.expr(f"IF({HOLDOUT_FILTER}, {value_expr}, {column})")
    )


def extract_predictions(rows):
    return [(key, predicted) for key, _, predicted in rows]


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def models(spark, source):
    return Models.at(spark, source)


def test_break_detector_meets_auc_threshold_without_label_leakage(models):
    scored = collect_rows(
        learn_break_detector(models.leg_context, models.measured, CUTOFF)
    )
    assert compute_roc_auc(scored) > 0.95
    flipped_df = override_holdout_column(
        models.leg_context, "has_cold_chain_break", "NOT has_cold_chain_break"
    )
    rescored = collect_rows(learn_break_detector(flipped_df, models.measured, CUTOFF))
    assert_same_rows(extract_predictions(rescored), extract_predictions(scored))


def test_break_detector_flags_extreme_temperature_excursion(models, source):
    sql = f"""SELECT min(leg_id) FROM {{leg_context}} JOIN {{leg_excursions}} USING (leg_id)
              WHERE {HOLDOUT_FILTER} AND max_temp_deviation_c = 0 AND total_readings > 100"""
    ((in_range_leg_id,),) = fetch_sql_rows(source, sql)
    offset_expr = f"IF(leg_id = '{in_range_leg_id}' AND hour(reading_ts) < 12, IF(temperature_unit = 'F', 63, 35), 0)"
    readings_df = models.raw["sensor_readings"].withColumn(
        "temperature_value", F.expr(f"temperature_value + {offset_expr}")
    )
    excursion_models = Models({**models.raw, "sensor_readings": readings_df})
    scored_df = learn_break_detector(
        excursion_models.leg_context, excursion_models.measured, CUTOFF
    )
    assert dict(extract_predictions(collect_rows(scored_df)))[in_range_leg_id] > 0.9


def test_dispatch_risk_meets_auc_threshold_and_matches_base_rate(models):
    summary_df = shipment_risk_summary(models.shipment_conditions)
    master_data = [models.raw[name] for name in ("products", "routes", "carriers")]
    scored = collect_rows(learn_dispatch_risk(summary_df, *master_data, CUTOFF))
    (base_rate,) = (
        summary_df.filter(f"NOT {HOLDOUT_FILTER}")
        .selectExpr("avg(int(shipment_risk_flag))")
        .first()
    )
    assert compute_roc_auc(scored) > 0.66
    assert sum(probability for *_, probability in scored) / len(
        scored
    ) == pytest.approx(base_rate, abs=0.03)
    flipped_df = override_holdout_column(
        summary_df, "shipment_risk_flag", "NOT shipment_risk_flag"
    )
    assert_same_rows(
        extract_predictions(
            collect_rows(learn_dispatch_risk(flipped_df, *master_data, CUTOFF))
        ),
        extract_predictions(scored),
    )


def test_leg_duration_model_beats_median_baseline(models, source):
    master_data = (models.raw["routes"], models.raw["carriers"])
    predictions = collect_rows(
        learn_leg_duration(models.leg_context, *master_data, CUTOFF)
    )
    sql = f"""SELECT date_sub('minute', leg_start_ts, leg_end_ts) FROM {{leg_context}}
              WHERE NOT {HOLDOUT_FILTER} AND leg_end_ts > leg_start_ts"""
    baseline = median(minutes for (minutes,) in fetch_sql_rows(source, sql))
    labeled = [(actual, pred) for _, actual, pred in predictions if actual is not None]
    assert sum(abs(actual - pred) for actual, pred in labeled) < 0.3 * sum(
        abs(actual - baseline) for actual, _ in labeled
    )
    open_legs_df = override_holdout_column(models.leg_context, "leg_end_ts", "NULL")
    assert_same_rows(
        extract_predictions(
            collect_rows(learn_leg_duration(open_legs_df, *master_data, CUTOFF))
        ),
        extract_predictions(predictions),
    )


@pytest.mark.parametrize(
    "cutoff", [CUTOFF, date(2000, 1, 1)], ids=["trained", "nothing to learn from"]
)
@pytest.mark.parametrize(
    "name, keys, upper",
    [
        ("learn_break_detector", "leg_id FROM {leg_context}", 1),
        ("learn_dispatch_risk", "shipment_id FROM {shipment_risk_summary}", 1),
        ("learn_leg_duration", "leg_id FROM {leg_context}", math.inf),
    ],
)
def test_every_holdout_row_has_valid_prediction(
    spark, awkward, name, keys, upper, cutoff
):
    rows = collect_rows(catalog()[name](spark, awkward, cutoff))
    assert_same_rows(
        [row[:1] for row in rows],
        fetch_sql_rows(awkward, f"SELECT {keys} WHERE ship_date >= '{cutoff}'"),
    )
    assert rows and all(
        math.isfinite(value) and 0 <= value <= upper for *_, value in rows
    )


def test_four_device_clusters_explain_most_variance(spark, data_dir):
    devices_pdf = learned.cluster_device_behaviour(
        spark, str(data_dir / "sf0.01")
    ).toPandas()
    features = devices_pdf[["median_offset_c", "spread_c"]]
    clusters = features.groupby(devices_pdf.cluster_no)
    assert list(clusters.mean().sort_values("median_offset_c").index) == [0, 1, 2, 3]
    assert ((features - clusters.transform("mean")) ** 2).values.sum() < 0.3 * (
        (features - features.mean()) ** 2
    ).values.sum()


def test_device_features_match_exact_median_and_iqr(spark, awkward, at_scale):
    sql = """SELECT device_id, median(x), quantile_cont(x, 0.75) - quantile_cont(x, 0.25)
             FROM (SELECT *, deviation_from_midpoint_c AS x FROM {midpoint_offsets})
             WHERE device_id IS NOT NULL AND x IS NOT NULL GROUP BY ALL HAVING count(DISTINCT leg_id) >= 3"""
    features_df = learned.cluster_device_behaviour(spark, awkward).drop("cluster_no")
    assert_same_rows(collect_rows(features_df), fetch_sql_rows(awkward, sql))
