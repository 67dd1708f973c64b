"""Word tokenization and n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from thermoline.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    unpack_bytes,
)

WHITE_SPACE = b" \t\n\v\f\r"
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Dictionary-encoded words from non-null texts. A word is a maximal run of bytes not in `separators`.

    `vocabulary` holds each distinct word once, `codes` gives the words of all texts as indexes into it, and the words
    of text `i` are `codes[offsets[i]:offsets[i + 1]]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        data, text_offsets = unpack_bytes(texts)
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        in_word = is_word_byte[data]
        after_boundary = np.concatenate(([True], ~in_word))
        after_boundary[text_offsets] = True
        is_word_start = in_word & after_boundary[:-1]
        word_bytes = data[in_word]
        encoded = pack_bytes(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        ).dictionary_encode()
        self.offsets = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def window_hashes(
        self, window_size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash for each n-gram of `window_size` words, and the offsets of each text's hashes.

        With `keep_short`, a text with at least one word but fewer than `window_size` yields a single window.
        """
        word_counts = np.diff(self.offsets)
        window_counts = np.maximum(
            word_counts - window_size + 1, (word_counts > 0) & keep_short
        )
        padded_hashes = np.insert(
            hash_values(self.vocabulary)[self.codes],
            np.repeat(self.offsets[1:], window_size - 1),
            0,
        )
        rolling_hashes = np.zeros(
            max(len(padded_hashes) - window_size + 1, 0), np.uint64
        )
        for step in range(window_size):
            rolling_hashes *= HASH_MULTIPLIER
            rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]
        text_starts = self.offsets[:-1] + np.arange(len(word_counts)) * (
            window_size - 1
        )
        return rolling_hashes[
            concat_ranges(text_starts, window_counts)
        ], lengths_to_offsets(window_counts)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string or binary value."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(values)
    )
