"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated once per epoch. A document's virtual finish time is its queue's
cumulative word count up to and including that document, divided by the source's target. Sorting by finish time
interleaves the queues so that every prefix has the target proportions; the mix is the longest prefix within the
budget. Running totals are range-partitioned, so no source is bottlenecked on one task, and text is never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.frames import salted_join_groups, with_running_totals, store
from thermoline.operators.relational import create_literal_df, join_null_safe

# Adds a `weight` column to a DataFrame with one row per `source`. Sources without a positive weight are excluded.
WeightFunction = Callable[[DataFrame], DataFrame]

_DOCUMENT_KEY = ["queue", "draw", "doc_id"]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name, with `None` for the null source. Unlisted sources are excluded."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_literal_df(
            sources.sparkSession, list(weights.items()), "source string, weight double"
        )
        return join_null_safe(sources, weights_df, ["source"], "left")

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.col("source").isNull())
        ranked = with_running_totals(flagged, ["is_null", "source"], {"rank": F.lit(1)})
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        ).drop("is_null", "rank")

    return add_weights


class CorpusMix:
    """A weighted sample of whole documents, with a budget of `budget_share` times the corpus word count.

    The budget is split across sources by weight. Each target is capped at `max_epochs` times the source's word count,
    and the excess is redistributed by weight. The order depends only on `seed` and the rows, so it is deterministic.

    A null source is treated as a separate source, and a null id as a regular id. Null or wordless texts have size 0
    and are never selected; long texts are never truncated. Ties in finish time are broken by source. Rows with the same
    id, source and text are selected together. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight_fn: WeightFunction,
        budget_share: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ):
        if budget_share < 0 or max_epochs < 1:
            raise ValueError(
                "The budget must not be negative, and there must be at least one epoch."
            )
        self._documents, self._seed = documents, seed
        n_words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast(
            "long"
        )
        doc_sizes = store(
            documents.select(
                *self._identity(), F.col("source").cast("string"), n_words.alias("size")
            )
        )
        totals = doc_sizes.groupBy("queue", "source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
        )
        totals = store(totals)
        self.budget = budget_share * (totals.agg(F.sum("source_size")).first()[0] or 0)
        targets = store(_with_targets(weight_fn(totals), self.budget, max_epochs))

        # Derive per-queue running totals from one global running total by subtracting each queue's start offset.
        queues = store(
            with_running_totals(
                targets.drop("source"), ["queue"], {"queue_end": F.col("source_size")}
            )
        )
        cumulative = with_running_totals(
            doc_sizes, _DOCUMENT_KEY, {"served": F.col("size")}
        )
        words_served = F.col("served") - F.col("queue_end") + F.col("source_size")
        self._queued = store(
            salted_join_groups(cumulative, queues, ["queue"], "draw").withColumn(
                "served", words_served
            )
        )

        epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch")
        # Stop sampling a queue once it reaches its target, so every source ends within one document of its target.
        eligible = self._queued.select("*", epochs).filter(
            "size > 0 AND epoch * source_size + served - size < target"
        )
        finish_times = eligible.selectExpr(
            *_DOCUMENT_KEY,
            "source",
            "size",
            "epoch",
            "(epoch * source_size + served) / target AS finish_time"
        )
        interleaved = with_running_totals(
            finish_times, ["finish_time", "queue"], {"words_so_far": F.col("size")}
        )
        self._taken = interleaved.filter(F.col("words_so_far") <= self.budget)

    def schedule(self) -> DataFrame:
        """Return one row per selected document and epoch. `words_so_far` gives the training order."""
        return self._taken.select(
            "doc_id", "source", "epoch", "size", "finish_time", "words_so_far"
        )

    def allocation(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and the number of words and copies selected."""
        with_copies = join_null_safe(
            self._queued, self._copies(), _DOCUMENT_KEY, "left"
        ).fillna(0, "copies")
        return with_copies.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, each repeated as many times as it was selected."""
        keyed_docs = self._documents.select(
            *self._identity(), F.struct("*").alias("document")
        )
        selected = join_null_safe(
            keyed_docs, store(self._copies()), _DOCUMENT_KEY, "inner"
        )
        return selected.select(F.inline(F.array_repeat("document", F.col("copies"))))

    def _copies(self) -> DataFrame:
        return self._taken.groupBy(_DOCUMENT_KEY).agg(
            (F.max("epoch") + 1).alias("copies")
        )

    def _identity(self) -> list[Column]:
        """Return the document key columns: a non-null source key, a seeded random sort key and the document id."""
        source = F.col("source").cast("string")
        doc_id = F.col("doc_id").cast("long")
        queue_key = F.coalesce(F.concat(F.lit("+"), source), F.lit("-"))
        return [
            queue_key.alias("queue"),
            F.xxhash64(F.lit(self._seed), doc_id, "text").alias("draw"),
            doc_id,
        ]


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: each source's weight times a common scale factor, capped at its capacity.

    Sources are exhausted in order of capacity per unit of weight. For each source, assuming that all earlier ones are
    exhausted gives a lower bound on the scale factor. One of these bounds is exact, so the factor is their maximum.
    """
    has_valid_weight = (F.col("weight") > 0) & ~F.isnan("weight")
    sources = store(sources.withColumn("supply", F.col("source_size") * max_epochs))
    eligible = sources.filter(has_valid_weight).withColumn(
        "depth", F.col("supply") / F.col("weight")
    )
    total_weight = eligible.agg(F.sum("weight")).first()[0] or 0.0
    cumulative = with_running_totals(
        eligible,
        ["depth", "queue"],
        {"supplied": F.col("supply"), "weighed": F.col("weight")},
    )
    remaining_budget = budget - (F.col("supplied") - F.col("supply"))
    remaining_weight = total_weight - F.col("weighed") + F.col("weight")
    scale = (
        cumulative.agg(F.max(F.try_divide(remaining_budget, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    target = F.when(
        has_valid_weight,
        F.least(F.col("supply").cast("double"), F.col("weight") * scale),
    ).otherwise(0.0)
    return sources.withColumn("target", target).drop("supply")
