"""Test the predefined queries on the sample corpus against their SQL definitions or an independent reference."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from tests.llm.test_bpe import tokenizers_of
from tests.llm.test_license_scan import reference_license_scan as license_places
from tests.llm.test_secret_scan import reference_pattern_spans
from tests.support import assert_same_rows, collect_rows, run_concurrently
from thermoline.llm import queries
from thermoline.llm.license_templates import NAME_TEMPLATES


def digest(value):
    return sha256(value.encode()).hexdigest()


def sql(source, statement):
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
    return connection.execute(statement).fetchall()


def token_digests(source, rows):
    reference_tokenizer, _ = tokenizers_of(queries.TOKENIZER_FILE)
    expected = []
    for doc_id, text in sql(source, "SELECT doc_id, text FROM documents"):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert_same_rows(rows, expected)


def secret_spans(source, rows):
    expected = []
    for doc_id, text in sql(source, "SELECT doc_id, text FROM documents"):
        spans = reference_pattern_spans(text)
        counts = Counter(span["kind"] for span in spans)
        serialized = ["{kind}:{start}:{end}".format(**s) for s in spans]
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest(",".join(serialized)),
            )
        )
    assert_same_rows([row[:5] for row in rows], expected)
    assert sum("random" in row[5] for row in rows) < 0.03 * len(rows)


def license_labels(source, rows):
    expected = []
    for doc_id, text in sql(source, "SELECT doc_id, text FROM documents"):
        n_words, matches = license_places(text, NAME_TEMPLATES)
        starts, labels = [start for _, start in matches], ",".join(
            sorted({NAME_TEMPLATES[i].label for i, _ in matches})
        )
        expected.append(
            (
                doc_id,
                n_words,
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        set(base_labels.split(",")) - {""} <= set(labels.split(","))
        for *_, base_labels, labels, _ in rows
    )


def toxicity_scores(source, rows):
    labels = dict(sql(source, "SELECT doc_id, toxic FROM labels"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert np.mean(is_correct) > 0.9


def nearest_embeddings(source, rows):
    ground_truth_sql = """SELECT q.vec_id, c.vec_id FROM embeddings q, embeddings c
               WHERE q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
               QUALIFY row_number() OVER (PARTITION BY q.vec_id
                                          ORDER BY list_distance(q.embedding, c.embedding)) <= 10"""
    expected = set(sql(source, ground_truth_sql))
    assert len(rows) == len(expected) and sum(
        (row[0], row[2]) in expected for row in rows
    ) >= 0.9 * len(expected)


def source_mix(source, rows):
    for name in {row[6] for row in rows}:
        _, sizes, totals, targets, sampled_words, *_ = zip(
            *(row for row in rows if row[6] == name)
        )
        assert set(totals) == {sum(sizes)} and abs(
            sum(sampled_words) - targets[0]
        ) <= max(sizes)


def url_verdicts(source, rows):
    blocked_sql = r"SELECT page_id FROM pages WHERE regexp_matches(url, 'example\.org/(es/|en/1)|\.com/de/')"
    assert_same_rows(
        [row[:1] for row in rows if row[3] and row[4] == "block"],
        sql(source, blocked_sql),
    )
    assert_same_rows(
        [row[:1] for row in rows], sql(source, "SELECT page_id FROM pages")
    )


QUERIES = (
    token_digests,
    secret_spans,
    license_labels,
    toxicity_scores,
    nearest_embeddings,
    source_mix,
    url_verdicts,
)
QUERIES_BY_NAME = {check.__name__: check for check in QUERIES}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    source = str(data_dir / "sf0.01")

    def validate_query(name):
        rows = collect_rows(getattr(queries, name)(spark, source))
        if name in QUERIES_BY_NAME:
            QUERIES_BY_NAME[name](source, rows)
        else:
            assert_same_rows(rows, sql(source, queries.read_sql_definition(name)))

    return run_concurrently(request, validate_query)


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "repeated_span_removal",
        "exact_duplicate_groups",
        *QUERIES_BY_NAME,
    ],
)
def test_query_matches_reference_on_sample_corpus(outcomes, name):
    outcomes[name].result()
