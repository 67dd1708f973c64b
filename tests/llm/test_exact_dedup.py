"""Test exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    build_rows_with_edge_cases,
)
from tests.support import assert_same_rows, collect_rows
from thermoline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256_prefix,
)

ROWS = [
    *build_rows_with_edge_cases(
        ["a b", "a  b", "A b", "a c", *["flood"] * 200, *EDGE_CASE_TEXTS]
    ),
    (None, "only a null id"),
]


def reference_exact_dedup(select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        canonical_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield [
            (doc_id, canonical_id, len(ids), doc_id == canonical_id) for doc_id in ids
        ]


@pytest.mark.parametrize(
    "keep, pick, content_hash",
    [
        ("smallest", min, sha256_prefix),
        ("largest", max, lambda text: F.length(text) % 4),
    ],
    ids=["strong hash", "colliding hash"],
)
def test_groups_documents_by_identical_text(spark, keep, pick, content_hash):
    groups_df = find_exact_duplicates(documents(spark, ROWS), keep, content_hash)
    assert_same_rows(
        collect_rows(groups_df.drop("text_sha256")),
        [row for group in reference_exact_dedup(pick) for row in group],
    )


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_dedup_keeps_one_unchanged_row_per_text(spark, keep, pick):
    input_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(input_df, keep)
    rows = collect_rows(deduped_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_same_rows(
        [row[:1] for row in rows],
        [group[0][1:2] for group in reference_exact_dedup(pick)],
    )
    assert all(
        row[:2] in ROWS
        and list(row[4:]) == [f"own {name}" for name in CONFLICTING_COLUMNS]
        for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )
