"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_words,
    text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from thermoline.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)


def apply_random_edits(words, num_edits, seed):
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    )


def build_corpus():
    chain_words = generate_words(1, 400)
    base_words = generate_words(2, 120)
    footer = text(3, 60)
    texts = [
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 200, 15)),
        *(apply_random_edits(base_words, seed % 4, seed) for seed in range(90)),
        *(f"{text(seed, 5 + seed % 20)} {footer}" for seed in range(100, 140)),
        # With 5-word shingles, Jaccard similarity is exactly 0.8 for the first pair and just below for the second.
        *(text(4, length) for length in (104, 84)),
        *(text(5, length) for length in (104, 83)),
        text(6, 30_000),
        f"{text(6, 30_000)} and an ending",
        f"{text(6, 10_000)} {text(7, 20_000)}",
        *("Three Short words", "three\tshort  WORDS", "three short", "É", "é"),
        *EDGE_CASE_TEXTS * 2,
    ]
    ids = random.Random(0).sample(range(-50, 1000), len(texts))
    return [
        *zip(ids, texts),
        (ids[0], texts[0]),
        (ids[1], text(5, 104)),
        (None, texts[0]),
        (None, texts[0]),
    ]


def reference_near_dedup(rows, shingle_size):
    def get_shingles(value):
        words = split_words(lower_ascii(value))
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(value)) for doc_id, value in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            None not in (left_id, right_id)
            and overlap
            and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
        ):
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize(
    "width, block_size",
    [(5, 128), (4, 3)],
    ids=["whole circles", "circles in many blocks"],
)
def test_groups_match_all_pairs_reference(spark, width, block_size):
    rows = build_corpus()
    groups_df = find_near_duplicates(
        documents(spark, rows), Similarity(shingle_words=width), block_size
    )
    assert_same_rows(collect_rows(groups_df), reference_near_dedup(rows, width))


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    expected = [
        (1, text(1, 100)),
        (3, text(2, 100)),
        (4, None),
        (5, ""),
        (None, text(1, 100)),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*expected, expected[0], (2, text(1, 99))])
    )
    assert_same_rows(collect_rows(deduped_df), collect_rows(documents(spark, expected)))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_min_and_max_hashes_each_estimate_jaccard_similarity():
    similarity = Similarity(shingle_words=1, bands=1000)
    texts = pa.array(
        [" ".join(map(str, range(start, start + 600))) for start in (0, 200)]
    )
    signature_a, signature_b = similarity.signatures(similarity.shingle_sets(texts))
    assert np.allclose((signature_a == signature_b).mean(axis=0), 400 / 800, atol=0.04)


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        Similarity(threshold=0)
