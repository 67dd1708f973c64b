"""Penalised linear models that give every row a prediction, even with nothing to learn from.

Frames carry a `features` vector and a `label`, which is null where it is unknown. Their first column is a key.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

_NUM_HASHED_FEATURES = 2**14
_ROWS_PER_TASK = 100_000
_MAX_ITERATIONS = 25


def hash_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Hash numeric and categorical columns into `features`. No vocabulary is needed, so null and unseen ids are safe."""
    return FeatureHasher(
        inputCols=columns, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    ).transform(df)


def repartition_for_training(df: DataFrame, num_rows: int) -> DataFrame:
    """Repartition by key based on the row count, and sort within partitions so that training is reproducible."""
    key = df.columns[0]
    num_partitions = min(
        math.ceil(num_rows / _ROWS_PER_TASK),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def with_probability(
    train_df: DataFrame, df: DataFrame, output_col: str, penalty: float
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add the positive-class probability to `df`.

    `penalty` is the L2 regularization strength, which is divided by the number of labeled rows.
    """
    labeled_df, label_stats = _prepare_training_data(train_df)
    if not label_stats.varies:
        return df.withColumn(
            output_col, F.lit((label_stats.total + 1) / (label_stats.n + 2))
        )
    estimator = LogisticRegression(
        regParam=penalty / label_stats.n, standardization=False, maxIter=_MAX_ITERATIONS
    )
    predictions_df = estimator.fit(
        repartition_for_training(labeled_df, label_stats.n)
    ).transform(df)
    return predictions_df.withColumn(output_col, vector_to_array("probability")[1])


def with_prediction(
    train_df: DataFrame, df: DataFrame, output_col: str, penalty: float
) -> DataFrame:
    """Fit a linear regression on `train_df` and add its prediction to `df`. See `with_probability` for `penalty`."""
    labeled_df, label_stats = _prepare_training_data(train_df)
    if not label_stats.varies:
        return df.withColumn(
            output_col, F.lit(label_stats.total / max(label_stats.n, 1))
        )
    estimator = LinearRegression(
        regParam=penalty / label_stats.n,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        predictionCol=output_col,
    )
    return estimator.fit(repartition_for_training(labeled_df, label_stats.n)).transform(
        df
    )


def _prepare_training_data(train_df: DataFrame) -> tuple[DataFrame, Row]:
    labeled_df = train_df.selectExpr(
        train_df.columns[0], "double(label) AS label", "features"
    ).dropna(subset="label")
    stats_exprs = (
        "count(*) AS n",
        "nvl(sum(label), 0) AS total",
        "min(label) < max(label) AS varies",
    )
    return labeled_df, labeled_df.selectExpr(*stats_exprs).first()
