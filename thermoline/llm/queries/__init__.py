"""Predefined corpus queries. Each takes a SparkSession and the corpus table directory, and returns a DataFrame.

The queries run the operators with fixed settings and return digests instead of long outputs. Where a result can be
expressed in plain SQL, a `.sql` file of the same name provides an unoptimized DuckDB reference implementation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm.bpe import encode_documents
from thermoline.llm.exact_dedup import find_exact_duplicates
from thermoline.llm.license_scan import find_licenses
from thermoline.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from thermoline.llm.mixing import CorpusMix, cyclic_weights
from thermoline.llm.near_dedup import Similarity, find_near_duplicates
from thermoline.llm.neighbours import find_nearest_neighbours
from thermoline.llm.secret_scan import (
    PATTERNS,
    build_training_samples,
    find_secrets,
    train_randomness_model,
)
from thermoline.llm.substring_dedup import remove_repeated_spans
from thermoline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from thermoline.llm.url_filter import UrlRule, classify_urls

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, source, "documents"),
        Similarity(shingle_words=4, threshold=0.8),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to host reputation."""
    return classify_urls(read_table(spark, source, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = score_toxicity(
        read_table(spark, source, "documents"),
        train_toxicity_from_source(spark, source),
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return build_standard_mix(read_table(spark, source, "documents")).allocation()


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return all secret spans in each document, plus counts and a digest of the fixed-pattern matches."""
    documents = read_table(spark, source, "documents")
    scan_results = find_secrets(
        documents, train_randomness_model(build_training_samples(documents))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_results.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return find_exact_duplicates(read_table(spark, source, "documents"), keep="largest")


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_with_standard_tokenizer(read_table(spark, source, "documents")).drop(
        "ids"
    )


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's match positions for the four license family names, all labels and the best match score."""
    scan_results = find_licenses(
        read_table(spark, source, "documents"), NAME_TEMPLATES + NOTICE_TEMPLATES
    )
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(NAME_TEMPLATES)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scan_results.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten nearest neighbours of every embedding whose id is divisible by 100."""
    embeddings = read_table(spark, source, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def repeated_span_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word spans found in an earlier document, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_spans(
        read_table(spark, source, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def train_toxicity_from_source(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `source`, excluding a 25% holdout set."""
    train_labels = read_table(spark, source, "labels").filter(~_is_held_out())
    return train_toxicity_model(read_table(spark, source, "documents"), train_labels)


def build_standard_mix(documents: DataFrame) -> CorpusMix:
    """Build a mix with a budget of 1.5x the corpus, round-robin source weights 5, 2 and 1, and at most two epochs."""
    return CorpusMix(
        documents, cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2
    )


def encode_with_standard_tokenizer(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return token ids, counts and digests using `TOKENIZER_FILE`. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    return encode_documents(documents, str(path), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def read_sql_definition(name: str) -> str:
    """Return the reference SQL for the named query."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
