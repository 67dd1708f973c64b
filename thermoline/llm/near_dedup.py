"""Near-duplicate detection with min-max hashing.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Hash each representative into one LSH bucket per band. Buckets with the same smallest id (the leader) form a
   candidate group, so a cluster of near duplicates is compared a few times instead of once per band.
3. Partition each group into bounded blocks that all include the leader. A task compares a block's full shingle sets
   and emits only a spanning forest, never all pairs. This resolves a tight cluster of any size in linear work.
4. In groups with multiple blocks, compare the documents still outside the largest component against all other members,
   block by block. As a result, no bucket is capped and no link is lost.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoline.llm.arrays import lengths_to_offsets, pack_lists, slices
from thermoline.llm.components import connected_components
from thermoline.llm.frames import (
    hash_bucket,
    limit_arrow_batch_size,
    salted_join_groups,
    store,
    select_texts,
)
from thermoline.llm.minmax_hash import Similarity

# Long documents occupy multiple slots in a block, which bounds its size in bytes as well as rows.
_SHINGLES_PER_PLACE = 1000
# Larger blocks in step 4 reduce how often each text is replicated.
_TILE_FACTOR = 4


def find_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity(), block_size: int = 128
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` for each input row.

    `block_size` is the number of documents a task compares at once and does not affect the result. Texts are never
    truncated. Null or wordless texts have no shingles and match nothing. Rows with a null id also match nothing and are
    kept. Rows with the same id are treated as one document with the links of all its texts. Other columns are ignored,
    and empty input produces empty output.
    """
    texts = limit_arrow_batch_size(select_texts(documents))
    schema = "doc_id long, n_shingles long, set_key binary, buckets array<long>"
    sketches = store(texts.mapInArrow(partial(_compute_sketches, similarity), schema))
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    unique_sets = store(
        linkable.groupBy("set_key").agg(
            F.min("doc_id").alias("other_id"), F.count("*").alias("n_rows")
        )
    )
    assigned = store(
        salted_join_groups(linkable, unique_sets, ["set_key"], "doc_id").drop(
            "set_key", "n_rows"
        )
    )

    members = store(_find_candidate_groups(assigned.filter("doc_id = other_id")))
    groups = store(
        members.groupBy("leader").agg(
            F.count("*").alias("n_rows"), _count_blocks(block_size).alias("blocks")
        )
    )
    members = store(
        salted_join_groups(members, groups, ["leader"], "doc_id").drop("n_rows")
    )
    candidates = store(
        texts.join(
            store(members.select("doc_id").distinct()), "doc_id", "left_semi"
        ).distinct()
    )

    block_ids = F.when(
        F.col("doc_id") == F.col("leader"), _all_block_ids("blocks")
    ).otherwise(_assigned_block_ids("blocks"))
    blocks = members.select("leader", F.explode(block_ids).alias("block"), "doc_id")
    links = _verify_candidate_links(blocks, candidates, similarity)
    components = connected_components(
        links.union(assigned.select("doc_id", "other_id"))
    )

    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        tiles = _build_unresolved_tiles(
            _with_component(multi_block_members, components),
            candidates,
            similarity,
            _TILE_FACTOR * block_size,
        )
        components = connected_components(
            _verify_candidate_links(tiles, candidates, similarity).union(components)
        )
    labelled = _with_component(sketches.select("doc_id", "n_shingles"), components)
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns unchanged and one row per non-null id."""
    id_counts = (
        find_near_duplicates(documents, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = store(id_counts.filter("NOT kept OR count > 1"))
    repeated_ids = duplicates.filter("kept")
    unique_docs = documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = documents.join(
        repeated_ids, documents["doc_id"] == repeated_ids["doc_id"], "left_semi"
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.to_json(F.struct("*")))
    )
    ranked = repeated_docs.select(F.struct("*").alias("document"), rank.alias("rank"))
    return unique_docs.union(ranked.filter("rank = 1").select("document.*"))


def _compute_sketches(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        buckets = similarity.buckets(
            [shingles for shingles in shingle_sets if len(shingles)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "set_key": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": pack_lists(
                    buckets.ravel(), lengths_to_offsets((sizes > 0) * similarity.bands)
                ),
            }
        )


def _find_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return (`leader`, `doc_id`, `n_shingles`) for documents that share an LSH bucket with another document."""
    entries = representatives.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n_rows")
    )
    collisions = salted_join_groups(
        entries, store(buckets.filter("n_rows > 1")), ["bucket"], "doc_id"
    )
    return collisions.select("leader", "doc_id", "n_shingles").distinct()


def _verify_candidate_links(
    blocks: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a spanning forest of the links in each block. All columns of `blocks` but `doc_id` form the block key."""

    def build_spanning_forest(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        ids = block["doc_id"].to_numpy()
        shingle_sets = [
            shingles
            for batch in slices(block.to_batches())
            for shingles in similarity.shingle_sets(batch["text"])
        ]
        roots = ids[similarity.smallest_linked(shingle_sets)]
        return pa.table({"doc_id": ids[ids != roots], "other_id": roots[ids != roots]})

    # A leader appears in every block of its group, so salt the join to spread replicating its text across tasks.
    block_keys = blocks.drop("doc_id").columns
    doc_counts = blocks.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
    block_texts = salted_join_groups(
        blocks, texts, ["doc_id"], F.xxhash64(*block_keys), sizes=doc_counts
    )
    return block_texts.groupBy(block_keys).applyInArrow(
        build_spanning_forest, "doc_id long, other_id long"
    )


def _build_unresolved_tiles(
    members: DataFrame, texts: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Build tiles (block pairs) that compare each unresolved member against every other member of its group.

    A member is unresolved (`is_stray`) if it is outside its group's largest component (`core`). Groups with the same
    core are merged to avoid repeating comparisons.
    """
    members = store(
        members.join(
            _find_linkable_ids(texts.join(members, "doc_id", "left_semi"), similarity),
            "doc_id",
        )
    )
    component_sizes = members.groupBy("leader", "component_id").count()
    core = F.max(F.struct("count", "component_id"))["component_id"].alias("core")
    groups = component_sizes.groupBy("leader").agg(
        core, F.sum("count").alias("n_rows"), F.count("*").alias("components")
    )
    members = salted_join_groups(
        members, store(groups.filter("components > 1")), ["leader"], "doc_id"
    )
    members = store(
        members.selectExpr(
            "core", "doc_id", "n_shingles", "component_id <> core AS is_stray"
        ).distinct()
    )

    block_counts = members.groupBy("core").agg(
        F.count("*").alias("n_rows"),
        _count_blocks(block_size, F.col("is_stray")).alias("stray_blocks"),
        _count_blocks(block_size, ~F.col("is_stray")).alias("core_blocks"),
    )
    # Unresolved blocks are numbered first and pair with every block. Core blocks pair only with unresolved blocks.
    is_unresolved = F.col("is_stray")
    core_offset = F.col("stray_blocks")
    block_id = F.when(is_unresolved, _assigned_block_ids("stray_blocks")[0]).otherwise(
        core_offset + _assigned_block_ids("core_blocks")[0]
    )
    paired_ids = F.sequence(
        F.lit(0),
        F.when(is_unresolved, core_offset + F.col("core_blocks")).otherwise(core_offset)
        - 1,
    )
    with_counts = salted_join_groups(members, store(block_counts), ["core"], "doc_id")
    block_pairs = with_counts.select(
        "core", "doc_id", block_id.alias("own"), F.explode(paired_ids).alias("partner")
    )
    return block_pairs.selectExpr(
        "core", "least(own, partner) AS low", "greatest(own, partner) AS high", "doc_id"
    )


def _find_linkable_ids(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ids of texts that share enough shingles with all other texts combined to meet the threshold.

    This prunes documents that only share boilerplate, with no false negatives and no pairwise comparisons.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingle_sets = similarity.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            shingles, first_indices, counts = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[first_indices]
            columns = [
                shingles.view(np.int64),
                counts,
                batch["doc_id"].take(row_indices),
                sizes[row_indices],
            ]
            yield pa.record_batch(columns, ["shingle", "n", "doc_id", "size"])

    partial_counts = texts.mapInArrow(
        count_shingles, "shingle long, n long, doc_id long, size long"
    )
    totals = partial_counts.groupBy("shingle").agg(
        *(F.expr(sql) for sql in ("sum(n) n", "min(doc_id) id", "min(size) size"))
    )
    unshared_counts = (
        totals.filter("n = 1").groupBy(F.col("id").alias("doc_id"), "size").count()
    )
    below_threshold = unshared_counts.filter(
        ~similarity.reached(F.col("size") - F.col("count"), F.col("size"))
    )
    # The bound does not apply to ids with multiple texts, so those are never pruned.
    ids = texts.groupBy("doc_id").count()
    return ids.join(
        below_threshold.select("doc_id", F.lit(1).alias("count")),
        ids.columns,
        "left_anti",
    ).select("doc_id")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _count_blocks(block_size: int, condition: Column | bool = True) -> Column:
    """Return an aggregate expression for the number of blocks needed by the documents matching `condition`."""
    slots = F.when(F.lit(condition), F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE))
    return F.ceil(F.sum(slots) / block_size)


def _assigned_block_ids(block_count_col: str) -> Column:
    return F.array(hash_bucket(F.col(block_count_col), "doc_id"))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)
