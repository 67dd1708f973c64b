"""Toxicity scoring with a bidirectional recurrent network applied to overlapping sliding windows of each text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.llm.arrays import slices
from thermoline.llm.frames import (
    bounded_sample,
    limit_arrow_batch_size,
    store,
    select_texts,
)
from thermoline.llm.toxicity_model import (
    FEATURE_BITS,
    NetworkConfig,
    Tokens,
    ToxicityModel,
)

THRESHOLD = 0.3


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    network: NetworkConfig = NetworkConfig(),
    max_labels: int = 30_000,
    max_fit_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`), using only their text as input.

    A deterministic sample of at most `max_labels` labels is broadcast, and document features are counted in Spark. The
    network is then fitted on the driver, on whole documents totalling at most `max_fit_bytes`, half for each class.

    Labels with a null id or value are ignored. A duplicate id or text counts once, and is toxic if any of its labels
    is. If either class has no words, the model scores every text with words at the base rate (0 if there are no labels).
    """
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    sampled_labels = bounded_sample(valid_labels, "doc_id", max_labels, network.seed)
    labelled = limit_arrow_batch_size(select_texts(documents)).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = store(
        labelled.groupBy(F.make_valid_utf8("text").alias("text")).agg(
            F.max("toxic").alias("toxic")
        )
    )
    model = ToxicityModel(network, examples.agg(F.avg("toxic")).first()[0] or 0.0)
    if 0 < model.base_rate < 1:
        model.counts = _count_features(examples)
        training_set = (
            _sample_within_byte_limit(examples, max_fit_bytes // 2)
            .toArrow()
            .sort_by("text")
        )
        model.fit(
            training_set["text"].combine_chunks(), training_set["toxic"].to_numpy()
        )
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each input row, returning `doc_id`, `score` (0 to 1) and `predicted` (1 if `score` >= `threshold`).

    A text's score is the maximum over its windows, so a long text does not dilute a toxic passage. Null texts and texts
    without words score 0. `doc_id` is passed through, so it may be null or duplicated. Other columns are ignored, and
    empty input produces empty output.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.score(batch["text"])}
            )

    texts = limit_arrow_batch_size(select_texts(documents)).withColumn(
        "text", F.make_valid_utf8("text")
    )
    scored = texts.mapInArrow(score_batches, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic. Preserves all columns and requires no shuffle."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slices(pa.table({"text": texts}).to_batches())
        return pa.array(
            np.concatenate([[], *(model.score(batch["text"]) for batch in batches)])
        )

    return limit_arrow_batch_size(documents).filter(
        score(F.make_valid_utf8(F.coalesce("text", F.lit("")))) < threshold
    )


def _count_features(examples: DataFrame) -> np.ndarray:
    """Count clean and toxic documents per feature. The hash space bounds the number of rows collected to the driver."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << FEATURE_BITS, np.int32)
        for batch in slices(batches):
            for features, label in zip(
                Tokens(batch["text"]).feature_sets(), batch["toxic"].to_pylist()
            ):
                counts[2 * features + label] += 1
        nonzero_idx = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch({"cell": nonzero_idx, "n": counts[nonzero_idx]})

    totals = (
        examples.mapInArrow(count_partition, "cell int, n int")
        .groupBy("cell")
        .agg(F.sum("n").cast("int").alias("n"))
    )
    sparse_counts = totals.toArrow()
    counts = np.zeros(2 << FEATURE_BITS, np.float32)
    counts[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    return counts.reshape(-1, 2)


def _sample_within_byte_limit(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Sample whole examples in deterministic hash order, up to `max_bytes` of text per class."""
    keyed = examples.withColumns(
        {"key": F.xxhash64("text"), "bytes": F.octet_length("text")}
    )
    candidates = keyed.filter(F.col("bytes") <= max_bytes)
    bytes_per_class, predicates = [0, 0], {}
    # Safe to collect: the number of examples is bounded by the number of sampled labels.
    for key, label, size in sorted(
        candidates.select("key", "toxic", "bytes").collect()
    ):
        bytes_per_class[label] += size
        if bytes_per_class[label] <= max_bytes:
            predicates[label] = f"toxic = {label} AND key <= {key}"
    return candidates.filter(" OR ".join(predicates.values()) or "false").select(
        "text", "toxic"
    )
