"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Map-side aggregation combines duplicates before the shuffle, so this scales to any number of copies of a text.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.frames import salted_join_groups, store, select_texts

KeepStrategy = Literal["smallest", "largest"]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def sha256_prefix(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def find_exact_duplicates(
    documents_df: DataFrame,
    keep: KeepStrategy = "smallest",
    hash_fn: Callable[[Column], Column] = sha256_prefix,
) -> DataFrame:
    """Group identical texts and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts of any length are compared byte for byte, so a `hash_fn` collision never merges different texts. Null text is
    treated as empty. Repeated rows each count toward `group_size` and get the same result. A null id is kept only if
    all ids in its group are null. Other columns are ignored. Empty input produces empty output.
    """
    hashed_df = select_texts(documents_df).withColumns(
        {"content_hash": hash_fn(F.col("text")), "text_sha256": F.sha2("text", 256)}
    )
    agg_exprs = [
        _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
        F.count("*").alias("n_rows"),
    ]
    groups_df = store(
        hashed_df.groupBy("content_hash", "text").agg(*agg_exprs).drop("text")
    )
    collisions_df = store(
        groups_df.groupBy("content_hash").count().filter("count > 1").drop("count")
    )

    # Join on the hash alone where it has no collisions. Only colliding hashes need the text in the join key.
    if collisions_df.isEmpty():
        result_df = salted_join_groups(hashed_df, groups_df, ["content_hash"], "doc_id")
    else:
        non_colliding_df = salted_join_groups(
            hashed_df,
            groups_df.join(collisions_df, "content_hash", "left_anti"),
            ["content_hash"],
            "doc_id",
        )
        colliding_df = store(hashed_df.join(collisions_df, "content_hash", "left_semi"))
        colliding_groups_df = store(
            colliding_df.groupBy("content_hash", "text").agg(*agg_exprs)
        )
        result_df = non_colliding_df.unionByName(
            colliding_df.join(colliding_groups_df, ["content_hash", "text"])
        )
    return result_df.selectExpr(
        "doc_id",
        "keep_id",
        "n_rows AS group_size",
        "doc_id <=> keep_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    documents_df: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Keep one row per distinct text, following the rules of `find_exact_duplicates` and preserving all columns.

    Rows with the same id and text are also reduced to one. Each distinct text is shuffled once.
    """
    text = F.coalesce("text", F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    # The text is already shuffled in the grouping key, so the struct only records whether it was null.
    row = F.struct("*").withField("text", F.substring("text", 1, 0))
    sort_key = {"smallest": doc_id, "largest": F.bitwise_not(doc_id)}[keep]
    grouped = documents_df.groupBy(
        sha256_prefix(text).alias("content_hash"), text.alias("content")
    )
    deduped_df = grouped.agg(
        F.min_by(row, F.struct(doc_id.isNull(), sort_key, F.to_json(row))).alias("row")
    )
    return deduped_df.select(
        F.col("row").withField("text", F.concat("row.text", "content")).alias("row")
    ).select("row.*")
