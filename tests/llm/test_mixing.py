"""Test that a corpus mix meets its source targets, both overall and in every prefix of its schedule."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import documents, text, split_words
from tests.support import assert_same_rows, collect_rows
from thermoline.llm.mixing import CorpusMix, named_weights, cyclic_weights

# Weights are assigned in code point order, so 'B', 'a', 'é' and null get 5, 2, 1 and 5.
SOURCE_DOC_COUNTS = {"a": 400, "B": 20, "é": 400, None: 300}
SOURCE_NAMES = [name for name, count in SOURCE_DOC_COUNTS.items() for _ in range(count)]
ROWS = [(i, text(i, 1 + i % 19), name) for i, name in enumerate(SOURCE_NAMES)]
ROWS += [
    (-1, None, "a"),
    (-2, " ", "B"),
    (None, "no id", "a"),
    (None, "no id either", "a"),
    ROWS[7],
    ROWS[405],
]


def build_standard_mix(docs):
    return CorpusMix(docs, cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2)


def reference_targets(weights, sizes, budget):
    targets = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in targets
        }
        shares = {
            name: (budget - sum(targets.values())) * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        capped = {
            name: 2.0 * sizes[name]
            for name in uncapped
            if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped


@pytest.fixture(scope="module")
def mix(spark):
    return build_standard_mix(documents(spark, ROWS))


@pytest.fixture(scope="module")
def allocation(mix):
    return mix.allocation().collect()


def test_allocation_caps_sources_and_redistributes_budget(allocation):
    assert_same_rows(
        [row[:2] for row in allocation],
        [(doc_id, len(split_words(value))) for doc_id, value, _ in ROWS],
    )
    sizes, sampled_words = Counter(), Counter()
    for row in allocation:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(
        {"B": 5, "a": 2, "é": 1, None: 5}, sizes, 1.5 * sizes.total()
    )
    assert targets["B"] == 2 * sizes["B"] and targets["é"] < sizes["é"]
    for row in allocation:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies in (0, 1, 2)
    assert all(
        abs(sampled_words[name] - targets[name]) <= 19 for name in SOURCE_DOC_COUNTS
    )
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() <= 19


def test_every_schedule_prefix_matches_target_proportions(mix, allocation):
    target_shares = {row.source: row.target / mix.budget for row in allocation}
    scheduled_words = defaultdict(int)
    for row in mix.schedule().orderBy("words_so_far").collect():
        scheduled_words[row.source] += row.size
        assert (
            abs(
                scheduled_words[row.source]
                - target_shares[row.source] * row.words_so_far
            )
            <= 2 * 19
        )


def test_documents_are_unchanged_and_repeated_as_allocated(spark, mix, allocation):
    mixed_rows = collect_rows(mix.documents())
    assert set(mixed_rows) <= set(collect_rows(documents(spark, ROWS)))
    assert_same_rows(
        [row[:1] for row in mixed_rows],
        [row[:1] for row in allocation for _ in range(row.copies)],
    )


def test_allocation_is_independent_of_partitioning(spark, allocation, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        collect_rows(build_standard_mix(documents(spark, ROWS[::-1])).allocation()),
        allocation,
    )


def test_excludes_unweighted_sources_and_over_budget_documents(spark):
    rows = [
        (1, "a b", "x"),
        (2, "c d", None),
        (3, "e f", "unnamed"),
        (4, text(1, 30_000), "long"),
    ]
    mix = CorpusMix(
        documents(spark, rows),
        named_weights({"x": 1, None: 1, "long": 1}),
        budget_share=0.5,
    )
    assert_same_rows(
        collect_rows(mix.allocation().select("doc_id", "copies")),
        [(1, 1), (2, 1), (3, 0), (4, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    mix = build_standard_mix(documents(spark, []))
    assert mix.allocation().isEmpty() and mix.documents().isEmpty()
