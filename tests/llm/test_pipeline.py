"""Test that every stage's effect is reflected in the final pipeline output."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import documents, text
from tests.llm.test_toxicity import example, labels
from tests.support import collect_rows, run_concurrently

# Null text, empty text, a duplicated row with very long text, a null id, and two ids with identical text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    *[(3, text(3, 30_000))] * 2,
    (None, text(4, 40)),
    (5, text(5, 40)),
    (6, text(5, 40)),
]
EXPECTED_IDS_BY_STAGE = {
    "toxicity": [1, 2, 3, 3, None, 5, 6],
    "exact_dedup": [1, 3, None, 5],
    "near_dedup": [1, 2, 3, None, 5],
    "mixing": [3, 3, None, 5, 6],
    "bpe": [1, 2, 3, 3, None, 5, 6],
}


def write_corpus(spark, corpus_dir, document_rows, label_rows):
    documents(spark, document_rows).write.parquet(str(corpus_dir / "documents.parquet"))
    labels(spark, label_rows).write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, tmp_path):
    rows = [(i, example(i), "web") for i in range(300)]
    rows += [
        (301, example(1), "web"),
        (302, f"{example(89)} more", "web"),
        (303, None),
        (304, "", "web"),
        rows[2],
    ]
    rows += [(305, text(305, 3000), "web"), (None, text(306, 50), "web")]
    source = write_corpus(
        spark, tmp_path, rows, [(i, int(i % 5 == 0)) for i in range(250)]
    )
    encoded_rows = run(spark, source).collect()
    counts_by_id = Counter(row.doc_id for row in encoded_rows)
    assert [name for name, _ in STAGES] == [
        "toxicity",
        "exact_dedup",
        "near_dedup",
        "mixing",
        "bpe",
    ]
    assert set(counts_by_id) == {i for i in range(300) if i % 5} | {305, None}
    assert set(counts_by_id.values()) == {1, 2}
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded_rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()


@pytest.fixture(scope="module")
def stage_results(request, spark, tmp_path_factory):
    source = write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        EDGE_CASE_ROWS,
        [(5, 0), (6, None), (None, 1)],
    )

    def run_stage(name):
        result_df = dict(STAGES)[name](spark, documents(spark, EDGE_CASE_ROWS), source)
        return result_df.dtypes, collect_rows(result_df)

    return run_concurrently(request, run_stage)


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, stage_results, name):
    dtypes, rows = stage_results[name].result()
    input_df = documents(spark, EDGE_CASE_ROWS)
    actual = Counter(row[0] for row in rows)
    expected = Counter(EXPECTED_IDS_BY_STAGE[name])
    assert expected <= actual <= (expected + expected if name == "mixing" else expected)
    assert (
        name == "bpe"
        or dtypes == input_df.dtypes
        and set(rows) <= set(collect_rows(input_df))
    )
