"""Convert raw documents to training tokens: toxicity filtering, exact and near deduplication, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the corpus table directory. Every stage except the
last preserves its input columns, whatever the schema. Nulls, empty texts and duplicate rows are handled by the stage's
underlying operator, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from thermoline import create_session
from thermoline.llm.exact_dedup import drop_exact_duplicates
from thermoline.llm.near_dedup import drop_near_duplicates
from thermoline.llm.queries import (
    read_table,
    encode_with_standard_tokenizer,
    build_standard_mix,
    train_toxicity_from_source,
)
from thermoline.llm.toxicity import drop_toxic
from thermoline.sources.scratch import scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_from_source(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group (5-word shingles, similarity >= 0.8) and texts with no words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the standard mix. Texts with no words are dropped."""
    return build_standard_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per input row, with digests of the ids and the decoded text."""
    return encode_with_standard_tokenizer(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next stage. A
    stage's intermediate tables are deleted as soon as its output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args()
    run(create_session(), options.source).write.parquet(options.output)
