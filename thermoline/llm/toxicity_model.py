"""Toxicity model: word and character features, a recurrent network over sliding windows, and the training loop.

Each word is represented by hashed features: the word itself, its prefixes and its suffixes. Each feature has a learned
embedding and a toxicity score based on its frequency in toxic and clean documents. This target encoding lets the network
learn from a few dozen toxic examples, where embeddings alone would overfit. During training, each document's own
contribution is subtracted from the counts (leave-one-out), so that inputs resemble those for unseen texts.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermoline.llm import bigru
from thermoline.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from thermoline.llm.words import HASH_MULTIPLIER, Words, hash_values

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
SUFFIX_LENGTHS = (3, 5)
FEATURES_PER_WORD = 1 + len(PREFIX_LENGTHS) + len(SUFFIX_LENGTHS)
FEATURE_BITS = 21

_EMBEDDING_ROWS = 1 << 16
_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters. Windows of `window` words start every `stride` words."""

    window: int = 32
    stride: int = 24
    hidden: int = 12
    embedding: int = 4
    steps: int = 200
    batch_documents: int = 32
    learning_rate: float = 0.02
    weight_decay: float = 0.15
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("Windows must cover every word: 0 < stride <= window.")


class Tokens:
    """A batch of tokenized texts, with hashed feature ids for each distinct word."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, SEPARATORS)
        lowercase_vocab = pc.utf8_lower(words.vocabulary.cast(pa.large_string()))
        hashes = [
            hash_values(lowercase_vocab),
            *_affix_hashes(lowercase_vocab, PREFIX_LENGTHS, salt=1),
            *_affix_hashes(pc.utf8_reverse(lowercase_vocab), SUFFIX_LENGTHS, salt=2),
        ]
        self.codes = words.codes
        self.offsets = words.offsets
        self.features = (np.stack(hashes, axis=1) >> (64 - FEATURE_BITS)).astype(
            np.int32
        )

    def feature_sets(self) -> list[np.ndarray]:
        """Return the distinct feature ids of each text."""
        return [
            distinct(self.features[distinct(self.codes[start:stop])])
            for start, stop in pairwise(self.offsets)
        ]


@dataclass
class ToxicityModel:
    """A toxicity classifier that falls back to `base_rate` when it has no `weights`.

    `counts` holds the number of clean and toxic documents containing each feature.
    """

    network: NetworkConfig
    base_rate: float
    counts: np.ndarray | None = None
    embeddings: np.ndarray | None = None
    weights: bigru.Weights | None = None

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability: the maximum over its windows, or 0 if it has no words."""
        tokens = Tokens(texts)
        scores = np.where(np.diff(tokens.offsets) > 0, self.base_rate, 0.0)
        if self.weights is not None and len(tokens.codes):
            inputs = self._inputs(
                tokens.features, _compute_feature_toxicity(self.counts[tokens.features])
            )
            windows, offsets = _build_windows(tokens.offsets, self.network)
            logits = self._logits(inputs, np.append(tokens.codes, -1)[windows])
            has_words = np.diff(offsets) > 0
            scores[has_words] = bigru.sigmoid(
                np.maximum.reduceat(logits, offsets[:-1][has_words]).astype(np.float64)
            )
        return scores

    def fit(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Train on documents already included in `counts`. The loss uses each document's highest-scoring window."""
        network = self.network
        rng = np.random.default_rng(self.network.seed)
        tokens = Tokens(texts)
        lengths = np.diff(tokens.offsets)
        rows_by_class = [
            np.flatnonzero((labels == label) & (lengths > 0)) for label in (0, 1)
        ]
        if not all(map(len, rows_by_class)):
            return
        self.embeddings = np.zeros((_EMBEDDING_ROWS, network.embedding), np.float32)
        self.weights = bigru.init_weights(
            FEATURES_PER_WORD + 2 * network.embedding, network.hidden, rng
        )
        optimizer = bigru.Adam(self.weights, network.weight_decay)
        for step in range(network.steps):
            batch_idx = np.concatenate(
                [
                    rng.choice(class_rows, network.batch_documents // 2)
                    for class_rows in rows_by_class
                ]
            )
            features = tokens.features[
                tokens.codes[
                    concat_ranges(tokens.offsets[batch_idx], lengths[batch_idx])
                ]
            ]
            learning_rate = network.learning_rate * (1 - step / network.steps)
            self._learn(
                features,
                lengths_to_offsets(lengths[batch_idx]),
                labels[batch_idx],
                optimizer,
                learning_rate,
            )
        # Training batches are class-balanced, so correct the intercept for the corpus base rate.
        self.weights["intercept"] += np.log(self.base_rate / (1 - self.base_rate))

    def _learn(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        optimizer: bigru.Adam,
        learning_rate: float,
    ) -> None:
        own_counts = np.eye(2, dtype=np.float32)[
            labels[offsets_to_row_indices(offsets)], None
        ]
        inputs = self._inputs(
            features, _compute_feature_toxicity(self.counts[features] - own_counts)
        )
        windows, window_offsets = _build_windows(offsets, self.network)
        logits = self._logits(inputs, windows)
        top_windows = windows[
            [
                start + logits[start:stop].argmax()
                for start, stop in pairwise(window_offsets)
            ]
        ].T

        logits, trace = bigru.forward(
            self.weights, inputs[top_windows].mT, top_windows >= 0
        )
        d_logits = (bigru.sigmoid(logits) - labels).astype(np.float32) / len(labels)
        gradients, d_inputs = bigru.backward(self.weights, trace, d_logits)
        optimizer.step(gradients, learning_rate)

        d_word, d_affixes = np.split(
            d_inputs.mT[top_windows >= 0][:, FEATURES_PER_WORD:], 2, axis=1
        )
        embedding_idx = features[top_windows[top_windows >= 0]] % _EMBEDDING_ROWS
        np.subtract.at(self.embeddings, embedding_idx[:, 0], learning_rate * d_word)
        np.subtract.at(
            self.embeddings, embedding_idx[:, 1:], learning_rate * d_affixes[:, None]
        )

    def _inputs(self, features: np.ndarray, feature_toxicity: np.ndarray) -> np.ndarray:
        """Build one input vector per word, plus a trailing zero vector for padding."""
        word_embeddings, *affix_embeddings = (
            self.embeddings[column % _EMBEDDING_ROWS] for column in features.T
        )
        return np.pad(
            np.concatenate(
                [feature_toxicity, word_embeddings, sum(affix_embeddings)], axis=1
            ),
            ((0, 1), (0, 0)),
        )

    def _logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute window logits in fixed-size batches, so floating-point rounding does not depend on other windows."""
        padded = np.pad(windows, ((0, -len(windows) % _WINDOW_BATCH_SIZE), (0, 0)))
        batches = padded.reshape(-1, _WINDOW_BATCH_SIZE, self.network.window).mT
        logits = [
            bigru.forward(self.weights, inputs[batch].mT, batch >= 0)[0]
            for batch in batches
        ]
        return np.concatenate(logits)[: len(windows)]


def _compute_feature_toxicity(counts: np.ndarray) -> np.ndarray:
    """Score each feature's association with toxic documents. Rare or mostly clean features score near 0."""
    clean, toxic = counts[..., 0], counts[..., 1]
    return 0.5 * np.log1p(np.square(toxic / (2 * clean + 2)))


def _build_windows(
    offsets: np.ndarray, network: NetworkConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices of all sliding windows, padded with -1, and each text's window offsets."""
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - network.window, 0)
    window_offsets = lengths_to_offsets(
        np.where(lengths > 0, -(-last_start // network.stride) + 1, 0)
    )
    row_idx = offsets_to_row_indices(window_offsets)
    window_idx = np.arange(len(row_idx)) - window_offsets[row_idx]
    starts = offsets[row_idx] + np.minimum(
        window_idx * network.stride, last_start[row_idx]
    )
    word_idx = starts[:, None] + np.arange(network.window)
    return np.where(word_idx < offsets[row_idx + 1, None], word_idx, -1), window_offsets


def _affix_hashes(
    words: pa.Array, lengths: tuple[int, ...], salt: int
) -> list[np.ndarray]:
    """Hash each word's prefixes of the given lengths. Shorter words are padded."""
    max_length = max(lengths)
    prefixes = words.to_numpy(zero_copy_only=False).astype(f"U{max_length}")
    prefix_hashes = [np.full(len(words), salt << 32, np.uint64)]
    for code_points in prefixes.view(np.uint32).reshape(-1, max_length).T:
        mixed = (prefix_hashes[-1] + code_points + 1) * HASH_MULTIPLIER
        prefix_hashes.append(mixed ^ mixed >> 29)
    return [prefix_hashes[length] for length in lengths]
