"""Test the toxicity model's gradients and its predictions on held-out texts. All toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, table, text
from tests.support import assert_same_rows, collect_rows
from thermoline.llm import bigru
from thermoline.llm.toxicity import (
    NetworkConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)

FAST_NETWORK_CONFIG = NetworkConfig(steps=100)


def example(seed):
    """Generate a sample text. Every fifth one contains two toxic words with a shared stem and random suffixes."""
    rng = random.Random(seed)
    words = generate_words(seed, 20 + seed % 90)
    for suffix in generate_words(-seed, 2 if seed % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), f"zwurk{suffix}")
    return " ".join(words)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    doc_rows = [
        *((i, example(i)) for i in range(400)),
        *enumerate(EDGE_CASE_TEXTS, start=400),
        (0, example(0)),
        (None, "x"),
    ]
    label_rows = [
        *((i, int(i % 5 == 0)) for i in range(400)),
        (0, 1),
        (1, None),
        (None, 1),
        (400, 0),
        (406, 0),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, doc_rows), labels(spark, label_rows), FAST_NETWORK_CONFIG
    )


def test_classifies_held_out_texts_accurately(spark, model):
    scored = collect_rows(
        score_toxicity(
            documents(spark, [(i, example(i)) for i in range(1000, 1300)]), model
        )
    )
    assert sum(predicted != (doc_id % 5 == 0) for doc_id, _, predicted in scored) <= 3


def test_detects_toxic_word_anywhere_in_long_text(model):
    long_text = text(1, 30_000)
    scores = model.score(
        pa.array(
            [
                long_text,
                f"ZWURKOS!! {long_text}",
                f"{long_text} zwurkpa",
                f"{long_text} (Zwurkel) {long_text}",
            ]
        )
    )
    assert scores[0] < 0.3 <= scores[1:].min()


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, example(5)),
        (50, example(5), "any", "xx"),
        (50, example(5)),
    ]
    scored = collect_rows(score_toxicity(documents(spark, rows), model))
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score, _ in scored)
    assert {score for doc_id, score, _ in scored if doc_id in (0, 1, 2)} == {0.0}
    assert len({score for doc_id, score, _ in scored if doc_id in (None, 50)}) == 1


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_rows = [(1, example(1001)), (1, example(1001)), (None, None), (3, "")]
    filtered_df = drop_toxic(documents(spark, [*clean_rows, (4, example(1005))]), model)
    assert_same_rows(
        collect_rows(filtered_df), collect_rows(documents(spark, clean_rows))
    )
    assert (
        drop_toxic(documents(spark, []), model).isEmpty()
        and score_toxicity(documents(spark, []), model).isEmpty()
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, marks):
    docs_df = documents(spark, [(1, "some words")])
    assert collect_rows(
        score_toxicity(
            docs_df,
            train_toxicity_model(docs_df, labels(spark, marks), FAST_NETWORK_CONFIG),
        )
    ) == [(1, 0.0, 0)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape)
        for name, w in bigru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    gradients, d_inputs = bigru.backward(
        weights, bigru.forward(weights, inputs, mask)[1], d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for idx in np.ndindex(values.shape):
            baseline = bigru.forward(weights, inputs, mask)[0] @ d_logits
            values[idx] += 1e-6
            perturbed = bigru.forward(weights, inputs, mask)[0] @ d_logits
            values[idx] -= 1e-6
            assert (perturbed - baseline) / 1e-6 == pytest.approx(
                gradient[idx], abs=1e-4
            )
