"""Test secret scanning against Python's regular expressions. All credentials here are fake."""

import random
import re
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_words, text, build_rows_with_edge_cases
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from thermoline.llm.secret_scan import (
    build_training_samples,
    find_secrets,
    train_randomness_model,
)
from thermoline.operators.relational import create_literal_df

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
HEX = "0f1e2d3c4b5a69788796a5b4"
RANDOM = "q7ZxV2kPw9RtY4mJc8LbN3vH"
TEXT_FRAGMENTS = ["token", "API_KEY", "apikey", "to\u212aen", "=", ": ", "'", " ", "😀"]
TEXT_FRAGMENTS += ["AKIA", "ABCD1234", HEX[:12], "abc", "\n"]


def reference_pattern_spans(value):
    value = value or ""
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in ASSIGNMENT_PATTERN.finditer(value)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", value)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", value)
        if len(m[0]) >= 24
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(spans)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        build_training_samples(
            documents(
                spark,
                build_rows_with_edge_cases([text(seed, 300) for seed in range(60)]),
            )
        )
    )


def test_pattern_spans_match_python_regex(spark, model):
    rng = random.Random(0)
    rows = build_rows_with_edge_cases(
        [
            f'😀 é token = "{HEX}" and {HEX[:23]} and {HEX.upper()}',
            "token=token = abcdefgh, secret: short, PassWd='123456'",
            f"AKIA{'X' * 15} AKIA{'X' * 16}",
            f"{HEX} " * 5000,
            *("".join(rng.choices(TEXT_FRAGMENTS, k=200)) for _ in range(100)),
        ]
    )
    secrets_df = find_secrets(documents(spark, rows), model)
    pattern_spans = [
        (doc_id, [span for span in spans if span["kind"] != "random"])
        for doc_id, spans in collect_rows(secrets_df)
    ]
    assert_same_rows(
        pattern_spans,
        [(doc_id, reference_pattern_spans(value)) for doc_id, value in rows],
    )
    assert "Python" not in get_executed_plan(secrets_df)


def test_model_only_adds_spans_not_covered_by_patterns(spark, model):
    rows = [(1, f"é {RANDOM} corberdanorFinguholo"), (2, f"secret={RANDOM}")]
    spans_by_doc = dict(collect_rows(find_secrets(documents(spark, rows), model)))
    assert spans_by_doc == {
        1: [{"kind": "random", "start": 2, "end": 26}],
        2: [{"kind": "assign", "start": 0, "end": 31}],
    }


def test_model_separates_held_out_random_strings_from_identifiers(spark, model):
    rng = random.Random(1)
    samples = [
        ("".join(rng.choices(ascii_letters + digits, k=20)), True) for _ in range(200)
    ]
    samples += [
        ("_".join(generate_words(seed, 4)).replace("é", ""), False)
        for seed in range(1000, 1200)
    ]
    held_out_df = create_literal_df(spark, samples, "value string, is_random boolean")
    assert (
        held_out_df.filter(
            (model.log_likelihood_ratio(F.col("value")) >= 12) != F.col("is_random")
        ).count()
        <= 4
    )


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = train_randomness_model(build_training_samples(documents(spark, [])))
    assert collect_rows(find_secrets(documents(spark, [(1, RANDOM)]), empty_model)) == [
        (1, [])
    ]
    assert find_secrets(documents(spark, []), empty_model).isEmpty()
