"""Test that the DataFrame helpers mitigate key skew without changing results."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from thermoline.llm.arrays import SLICE_BYTES
from thermoline.llm.components import connected_components
from thermoline.llm.frames import (
    bounded_sample,
    limit_arrow_batch_size,
    salted_join_groups,
    with_running_totals,
    store,
)
from thermoline.operators.relational import create_literal_df


@pytest.mark.parametrize("sizes_apart", [False, True])
def test_salted_join_spreads_hot_key_across_partitions(spark, configure, sizes_apart):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    counts_df = store(skewed_df.groupBy("key").agg(F.count("*").alias("n_rows")))
    groups_df, sizes_df = (
        (counts_df.drop("n_rows"), counts_df) if sizes_apart else (counts_df, None)
    )
    joined_df = salted_join_groups(skewed_df, groups_df, ["key"], "id", sizes_df)
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6000


def test_running_totals_span_partitions_and_are_equal_for_ties(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    input_df = spark.range(400).selectExpr("id", "id div 2 AS place")
    prefix_sums = list(accumulate(range(400)))
    totals_df = with_running_totals(input_df, ["place"], {"total": F.col("id")})
    assert_same_rows(
        collect_rows(totals_df), [(i, i // 2, prefix_sums[i | 1]) for i in range(400)]
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_rows(bounded_sample(spark.range(0, 9000, 1, num_partitions), "id", 50))
        for num_partitions in (2, 7)
    )
    assert first == second and len(first) == 50


@pytest.mark.parametrize(
    "chosen", [None, 100_000], ids=["by default", "as the session says"]
)
def test_limits_arrow_batch_size(spark, configure, chosen):
    if chosen:
        configure({"spark.sql.execution.arrow.maxBytesPerBatch": str(chosen)})
    texts_df = limit_arrow_batch_size(
        spark.range(0, 2000, 1, 1).selectExpr("repeat('x', 5000) AS text")
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(collect_rows(sizes_df))[0] == pytest.approx(
        chosen or SLICE_BYTES, abs=6000
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100, 160), 60)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(-5, 40)), (500, 500)]
    components_df = connected_components(
        create_literal_df(spark, edges, "doc_id long, other_id long")
    )
    expected = [
        *((node, 100) for node in range(101, 160)),
        *((node, -5) for node in [*range(-4, 40), 999]),
    ]
    assert_same_rows(collect_rows(components_df), expected)
