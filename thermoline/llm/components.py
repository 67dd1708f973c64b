"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.llm.frames import salted_join_groups, store


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return (`doc_id`, `component_id`) for the graph with edges (`doc_id`, `other_id`).

    `component_id` is the smallest node id in the component; that node itself is omitted from the output. Each
    iteration reconnects edges to each node's smallest neighbour, halving paths until every component is a star graph.
    """
    edges_df = pairs_df.filter("doc_id <> other_id").selectExpr(
        "greatest(doc_id, other_id) AS high", "least(doc_id, other_id) AS low"
    )
    while True:
        edges_df = store(edges_df.distinct())
        endpoints_df = edges_df.selectExpr("explode(array(high, low)) AS node", "low")
        nodes_df = store(
            endpoints_df.groupBy("node").agg(
                F.min("low").alias("parent"), F.count("*").alias("n_rows")
            )
        )
        if nodes_df.filter("parent < node AND n_rows > 1").isEmpty():
            return edges_df.toDF("doc_id", "component_id")
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            parents_df = nodes_df.toDF(endpoint, f"{endpoint}_parent", "n_rows")
            edges_df = salted_join_groups(
                edges_df, parents_df, [endpoint], spread_by=other_endpoint
            ).drop("n_rows")
        edges_df = edges_df.selectExpr(
            "explode(array(high, greatest(high_parent, low_parent))) AS high",
            "least(high_parent, low_parent) AS low",
        ).filter("high <> low")
