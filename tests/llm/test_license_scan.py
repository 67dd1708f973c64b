"""Test license scanning against a brute-force search for every phrase at every word offset."""

import random
import re

import pytest

from tests.llm.corpus import documents, lower_ascii, text, build_rows_with_edge_cases
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from thermoline.llm.license_scan import find_licenses
from thermoline.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)

TEXT_FRAGMENTS = (
    "GNU general Public license LICENSE apache MIT cc CC by BY é licensé".split()
    + ["gnu general public"]
)
(BSD,) = (notice.text for notice in NOTICE_TEMPLATES if notice.label == "bsd")


def reference_license_scan(value, templates):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(raw_text))

    words = tokenize(value)
    phrases = [tokenize(template.text) for template in templates]
    candidates = [
        (i, start) for i, phrase in enumerate(phrases) for start in range(len(words))
    ]
    return len(words), [
        (i, start)
        for i, start in candidates
        if words[start : start + len(phrases[i])] == phrases[i]
    ]


def test_finds_every_license_name_occurrence(spark):
    rng = random.Random(0)
    templates = [
        *NAME_TEMPLATES,
        LicenseTemplate("one word", "Apache"),
        LicenseTemplate("overlapping", "cc cc cc"),
    ]
    separators = [" ", " ", "-", "_", "\x00", "\n", "\u00a0", ""]
    random_texts = [
        "".join(rng.choice(TEXT_FRAGMENTS) + rng.choice(separators) for _ in range(150))
        for _ in range(60)
    ]
    rows = build_rows_with_edge_cases(
        [
            "MIT License",
            "license",
            "public license",
            f"{text(1, 30_000)} CC-BY",
            *random_texts,
        ]
    )
    licenses_df = find_licenses(documents(spark, rows), templates)
    actual = [
        (doc_id, n, [(m["template"], m["start"]) for m in matches])
        for doc_id, n, matches in collect_rows(licenses_df)
    ]
    assert_same_rows(
        actual,
        [(doc_id, *reference_license_scan(value, templates)) for doc_id, value in rows],
    )
    assert "Python" not in get_executed_plan(licenses_df)


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    variants = [
        f"// {text(1, 7)}\n// " + BSD.upper().replace(", ", ",\n// "),
        BSD.replace("with or without", "says Example Ltd., with or without").replace(
            "following", "next"
        ),
        BSD.replace("are permitted", "are not permitted"),
        f"x x x x source and binary forms {text(2, 4)} are permitted provided",
    ]
    rows = [
        *enumerate(variants),
        *enumerate((notice.text for notice in NOTICE_TEMPLATES), start=100),
    ]
    matches_by_id = {
        doc_id: matches
        for doc_id, _, matches in collect_rows(find_licenses(documents(spark, rows)))
    }
    assert [(m["label"], m["start"], m["score"]) for m in matches_by_id[0]] == [
        ("bsd", 7, 1.0)
    ]
    assert [(m["label"], 0.8 < m["score"] < 1) for m in matches_by_id[1]] == [
        ("bsd", True)
    ]
    assert matches_by_id[2] == matches_by_id[3] == []
    assert all(
        notice.label in {m["label"] for m in matches_by_id[doc_id]}
        for doc_id, notice in enumerate(NOTICE_TEMPLATES, start=100)
    )


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        find_licenses(
            documents(spark, []), [LicenseTemplate("x", "some terms", ("other terms",))]
        )


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(documents(spark, [])).isEmpty()
