"""K-means clustering of devices by bias and noise."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.learning.linear import repartition_for_training
from thermoline.operators.calibration import offset_quartiles
from thermoline.rules import DEFAULT_RULES, Rules
from thermoline.sources.scratch import materialize


def cluster_device_behaviour(
    offsets_df: DataFrame, n_clusters: int = 4, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster devices with at least `rules.drift_min_legs` legs by the median and interquartile range of their offsets.

    Clusters are numbered from the coldest centroid to the warmest.
    """
    devices_df = materialize(
        offset_quartiles(offsets_df)
        .filter(f"legs_observed >= {rules.drift_min_legs}")
        .selectExpr("device_id", "q2 AS median_offset_c", "q3 - q1 AS spread_c")
    )
    n_devices = devices_df.count()
    if n_devices < 2:
        return devices_df.withColumn("cluster_no", F.expr("0L"))
    features_df = VectorAssembler(
        inputCols=["median_offset_c", "spread_c"], outputCol="features"
    ).transform(devices_df)
    # With the default initSteps=2, a few outlier devices can result in fewer initial centroids than clusters.
    model = KMeans(k=n_clusters, initSteps=4, seed=0, tol=1e-3).fit(
        repartition_for_training(features_df, n_devices)
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks_sql = ", ".join(
        f"{sorted(centroids).index(centroid)}L" for centroid in centroids
    )
    return model.transform(features_df).selectExpr(
        *devices_df.columns, f"array({cluster_ranks_sql})[prediction] AS cluster_no"
    )
