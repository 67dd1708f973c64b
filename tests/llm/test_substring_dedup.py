"""Test substring deduplication against an in-memory index of all sliding windows."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from thermoline.llm import substring_dedup
from thermoline.llm.substring_dedup import remove_repeated_spans

WINDOW = 6


def build_corpus():
    rng = random.Random(0)
    passage = generate_words(1, 60)
    texts = [
        *(
            f"{text(seed, 9)} {' '.join(passage[seed % 7 : 60 - seed % 11])}\n{text(-seed, 3)}"
            for seed in range(10, 50)
        ),
        # A two-word vocabulary produces a graph with many branches and cycles.
        *(" ".join(rng.choices("ab", k=rng.randint(4, 14))) for _ in range(40)),
        *(
            f"{text(2, length)} {text(seed, 3)}"
            for seed, length in ((60, 20), (61, WINDOW), (62, WINDOW - 1))
        ),
        f"{text(3, 8)} between {text(3, 8)}",
        f"{text(4, 8)} twice {text(4, 8)}",
        f"{text(4, 8)} again {text(4, 8)}",
        text(4, 8).upper(),
        f"{text(5, 20_000)} {text(2, 20)}",
        "la " * 300,
        "la\t" * 200,
        *EDGE_CASE_TEXTS,
    ]
    ids = rng.sample(range(-(2**40), 2**40), len(texts))
    return [
        *zip(ids, texts),
        *[(ids[0], texts[0])] * 3,
        (ids[1], texts[80]),
        (None, texts[0]),
    ]


def reference_substring_dedup(rows):
    def sliding_windows(words):
        return [
            tuple(words[pos : pos + WINDOW]) for pos in range(len(words) - WINDOW + 1)
        ]

    min_doc_ids = {}
    for doc_id, doc_text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(sliding_windows(split_words(doc_text)), doc_id)
    for doc_id, doc_text in rows:
        words = split_words(doc_text)
        starts = [
            pos
            for pos, window in enumerate(sliding_windows(words))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed = {pos + offset for pos in starts for offset in range(WINDOW)}
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


@pytest.mark.parametrize("key_bits", [48, 8], ids=["strong hash", "colliding hash"])
def test_removes_exactly_the_duplicate_windows(spark, key_bits):
    rows = build_corpus()
    deduped_df = remove_repeated_spans(documents(spark, rows), WINDOW, key_bits)
    assert_same_rows(
        collect_rows(deduped_df.drop("removed")), reference_substring_dedup(rows)
    )


@pytest.mark.parametrize("key_bits", [48, 8], ids=["strong hash", "colliding hash"])
def test_bucket_split_across_batches_matches_reference(
    spark, configure, monkeypatch, key_bits
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    monkeypatch.setattr(substring_dedup, "_EDGES_AT_ONCE", 5)
    rows = build_corpus()
    deduped_df = remove_repeated_spans(documents(spark, rows), WINDOW, key_bits)
    assert_same_rows(
        collect_rows(deduped_df.drop("removed")), reference_substring_dedup(rows)
    )


def test_texts_sharing_an_id_are_each_deduplicated_against_earlier_documents(spark):
    earlier_rows = [(1, text(1, 20))]
    same_id_rows = [(2, f"{prefix} {text(1, 20)}") for prefix in ("a", "b", "c d")]
    deduped_df = remove_repeated_spans(
        documents(spark, earlier_rows).union(
            documents(spark, same_id_rows).coalesce(1)
        ),
        WINDOW,
    )
    assert_same_rows(
        collect_rows(deduped_df.drop("removed")),
        reference_substring_dedup(earlier_rows + same_id_rows),
    )


def test_long_duplicate_passage_is_reported_as_one_span(spark):
    rows = [(1, text(1, 80)), (2, f"before it {text(1, 80)} after")]
    deduped_df = (
        remove_repeated_spans(documents(spark, rows))
        .orderBy("doc_id")
        .select("removed", "text")
    )
    assert collect_rows(deduped_df) == [
        ([], text(1, 80)),
        ([{"start": 2, "stop": 82}], "before it after"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_corpus_and_empty_documents(spark, rows):
    deduped_df = remove_repeated_spans(documents(spark, rows))
    assert_same_rows(
        collect_rows(deduped_df), [(doc_id, 0, 0, [], "") for doc_id, _ in rows]
    )
