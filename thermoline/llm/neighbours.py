"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

Each vector is assigned to a cell, and the cells are range-partitioned into shards of bounded size, so an oversized cell
spans multiple shards. Each query probes the nearest cells until it has enough candidates and is routed to their shards,
where blocks of queries rerank their candidates by exact distance. The candidate count is calibrated against a
brute-force search on a sample of the queries.

Identical vectors tie on distance, and ties are broken by the smaller id, so only the first k + 1 duplicates are
reranked. This does not affect the results and avoids quadratic work on heavily duplicated vectors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from thermoline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_lists,
    concat_ranges,
    mark_run_starts,
    unpack_lists,
)
from thermoline.llm.frames import bounded_sample, hash_bucket, salted_join_groups, store
from thermoline.llm.multi_index import MultiIndex
from thermoline.operators.relational import create_literal_df

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "cell": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Index and search settings. Search depth is calibrated to reach `recall` on up to `calibration_queries` queries.

    The codebooks are trained on the driver from at most `max_fit_rows` vectors, targeting `cell_rows` rows per cell.
    `max_centroids` caps their size, which also bounds the collected table of cell sizes. Each task holds about
    `shard_rows` vectors and `block_queries` queries at a time.
    """

    recall: float = 0.97
    calibration_queries: int = 200
    max_fit_rows: int = 20_000
    cell_rows: int = 8
    max_centroids: int = 1024
    shard_rows: int = 2048
    block_queries: int = 2048
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. The score is the exact distance in double precision. Ties are
    broken by the smaller id, and the row with the query's own id is excluded.

    Rows are dropped if their id is null, or if their vector is null, empty, all zeros, has a null or non-finite
    component, or differs from the most common dimension. Duplicate ids keep only their smallest vector. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    valid_vectors = store(_select_valid_vectors(vectors))
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("length")
    ).count()
    dimension, n_rows = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        0,
        0,
    )
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)
    queries = store(
        _select_valid_vectors(queries).filter(F.size("embedding") == dimension)
    )
    if queries.isEmpty():
        return create_literal_df(vectors.sparkSession, [], _RESULT_SCHEMA)

    sample = _to_embedding_matrix(
        bounded_sample(
            valid_vectors, "vec_id", config.max_fit_rows, config.seed
        ).toArrow()
    )
    n_centroids = min(math.isqrt(n_rows // config.cell_rows) + 1, config.max_centroids)
    shards = _Shards(
        valid_vectors, MultiIndex.fit(sample, n_centroids, config.seed), k, config
    )

    # Pad the calibration set with indexed vectors when there are too few queries.
    calibration_set = store(
        bounded_sample(queries, "vec_id", config.calibration_queries, config.seed)
    )
    padding = bounded_sample(
        valid_vectors,
        "vec_id",
        config.calibration_queries - calibration_set.count(),
        config.seed + 1,
    )
    calibration_set = store(
        calibration_set.union(padding.join(calibration_set, "vec_id", "left_anti"))
    )
    n_candidates = max(shards.candidates_for_recall(calibration_set), k + 1)
    return shards.nearest(queries, n_candidates).select(
        "query_id", "rank", "vec_id", "score"
    )


class _Shards:
    """Cell and shard assignments for every vector that can appear in a query's top `k`."""

    def __init__(
        self, rows: DataFrame, index: MultiIndex, k: int, config: SearchConfig
    ):
        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "cell", pa.array(index.cells(_to_embedding_matrix(batch)))
                )

        assigned = rows.mapInArrow(assign_cells, f"{rows.schema.toDDL()}, cell long")
        # Spark applies this limit within each task before the shuffle. Keep k + 1, as one may be the query itself.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        assigned = store(
            assigned.withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= k + 1)
            .drop("copy")
        )
        cell_counts = assigned.groupBy("cell").count().toArrow()
        sizes = np.zeros(index.n_cells, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        self._index = index
        self._k = k
        self._search = config
        self._sizes = sizes

        starts = pa.array(lengths_to_offsets(sizes)[cell_counts["cell"].to_numpy()])
        cell_layout = F.broadcast(
            rows.sparkSession.createDataFrame(
                cell_counts.append_column("start", starts)
            )
        )
        position = F.col("start") + hash_bucket(F.col("count"), "vec_id")
        shard = F.floor(position / config.shard_rows).alias("shard")
        self._rows = assigned.join(cell_layout, "cell").select(*assigned.columns, shard)

    def nearest(self, queries: DataFrame, candidates: int) -> DataFrame:
        """Return each query's top `k` neighbours after probing enough cells to cover `candidates` rows."""
        k = self._k
        route = partial(
            _route_queries,
            self._index,
            self._sizes,
            candidates,
            self._search.shard_rows,
        )
        probes = store(
            queries.mapInArrow(
                route, f"{queries.schema.toDDL()}, shard long, cells array<long>"
            )
        )
        probe_counts = store(probes.groupBy("shard").agg(F.count("*").alias("n_rows")))
        n_blocks = F.ceil(F.col("n_rows") / self._search.block_queries)
        probes = salted_join_groups(
            probes, probe_counts, ["shard"], "vec_id"
        ).withColumn("block", hash_bucket(n_blocks, "vec_id"))
        blocks = probe_counts.select(
            "shard", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block")
        )
        cogrouped = probes.groupBy("shard", "block").cogroup(
            self._rows.join(blocks, "shard").groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(
            lambda block, shard: _rerank(block, shard, k),
            from_arrow_schema(_HITS_SCHEMA),
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return hits.withColumn("rank", rank).filter(F.col("rank") <= k)

    def candidates_for_recall(self, queries: DataFrame) -> int:
        """Estimate the candidate count needed for the target recall, using brute force on a bounded set of queries."""
        ground_truth = self.nearest(queries, int(self._sizes.sum()))
        cells_by_query = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
        )
        query_table, depths = queries.toArrow(), [0]
        for query_id, query in zip(
            query_table["vec_id"].to_pylist(), _to_embedding_matrix(query_table)
        ):
            if query_id in cells_by_query:
                depths += self._index.depths(
                    query, self._sizes, cells_by_query[query_id]
                )
        return int(np.quantile(depths, self._search.recall, method="higher"))


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    non_null = vectors.select(F.col("vec_id").cast("long"), "embedding").dropna()
    valid_vectors = non_null.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values, _ = unpack_lists(pa.table(rows)["embedding"].combine_chunks())
    return values.astype(np.float64).reshape(rows.num_rows, -1)


def _route_queries(
    index: MultiIndex,
    sizes: np.ndarray,
    candidates: int,
    shard_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, listing the cells to probe in that shard."""
    offsets = lengths_to_offsets(sizes)
    for batch in batches:
        for row_index, query in enumerate(_to_embedding_matrix(batch)):
            cells = np.sort(
                index.probe(query, sizes, candidates)
                if candidates < offsets[-1]
                else np.flatnonzero(sizes)
            )
            first = offsets[cells] // shard_rows
            last = (offsets[cells + 1] - 1) // shard_rows
            shards = concat_ranges(first, last - first + 1)
            cells = np.repeat(cells, last - first + 1)
            starts = np.flatnonzero(mark_run_starts(shards))
            probes = batch.take(np.full(len(starts), row_index)).append_column(
                "shard", pa.array(shards[starts])
            )
            yield probes.append_column(
                "cells", pack_lists(cells, np.append(starts, len(cells)))
            )


def _rerank(probes: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` rows by exact distance within the cells it probes in this shard."""
    if not probes.num_rows or not shard.num_rows:
        return _HITS_SCHEMA.empty_table()
    shard = shard.sort_by("cell")
    queries = _to_embedding_matrix(probes)
    query_ids = probes["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(shard)
    ids = shard["vec_id"].to_numpy()
    cells = shard["cell"].to_numpy()
    probed_cells, offsets = unpack_lists(probes["cells"].combine_chunks())
    starts = np.searchsorted(cells, probed_cells)
    stops = np.searchsorted(cells, probed_cells, "right")

    top_rows, scores = [], []
    for query, query_id, start, stop in zip(queries, query_ids, offsets, offsets[1:]):
        rows = concat_ranges(starts[start:stop], stops[start:stop] - starts[start:stop])
        rows = rows[ids[rows] != query_id]
        differences = vectors[rows] - query
        distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
        order = np.lexsort((ids[rows], distances))[:k]
        top_rows.append(rows[order])
        scores.append(distances[order])
    query_rows = offsets_to_row_indices(lengths_to_offsets(list(map(len, top_rows))))
    top_rows = np.concatenate(top_rows)
    return pa.table(
        [query_ids[query_rows], ids[top_rows], cells[top_rows], np.concatenate(scores)],
        schema=_HITS_SCHEMA,
    )
