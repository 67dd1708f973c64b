"""Content-defined chunking of text batches, with re-encoding of the tokens at chunk boundaries."""

import numpy as np
import pyarrow as pa

from thermoline.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_bytes,
    pack_lists,
    concat_ranges,
    unpack_bytes,
    unpack_lists,
)
from thermoline.llm.tokenizer import WordwiseTokenizer, find_word_boundaries

# Window sizes to try when re-encoding a chunk boundary, in words on each side.
_REACHES = (1, 2, 4)
_ROLLING_BASE = 0x01000193
_HASH_WINDOW_BYTES = 16


class Chunks:
    """Splits texts where a rolling hash falls below a threshold, about every `mean_bytes` bytes.

    Cut points depend only on local content, so a passage is chunked the same way at any position. They fall on
    character boundaries, usually inside words, and are far enough apart that re-encoding windows do not overlap.
    """

    def __init__(self, texts: pa.Array, mean_bytes: int):
        self._data, self._offsets = unpack_bytes(texts)
        self._edges = find_word_boundaries(self._data, self._offsets)
        candidates = np.flatnonzero(
            _rolling_hashes(self._data) < (1 << 32) // mean_bytes
        )
        candidates = candidates[self._data[candidates] & 0xC0 != 0x80]
        boundaries = distinct(np.concatenate([candidates, self._offsets]))
        has_min_gap = (
            np.diff(np.searchsorted(self._edges, boundaries)) > 2 * _REACHES[-1]
        )
        self._cuts = np.setdiff1d(
            boundaries[1:-1][has_min_gap[:-1] & has_min_gap[1:]], self._offsets
        )
        self._bounds = distinct(np.concatenate([self._cuts, self._offsets]))
        self.contents = pack_bytes(self._data, self._bounds)

    def join(
        self, encoded_chunks: pa.ListArray, tokenizer: WordwiseTokenizer
    ) -> pa.ListArray:
        """Merge independently encoded chunks into the token ids of each full text.

        The words to the left and right of each cut point are re-encoded, both separately and jointly. The joint
        encoding replaces the two halves if they match the ends of their chunks and it leaves the outermost tokens
        unchanged. Otherwise the window is widened, eventually falling back to encoding the full text.
        """
        ids, id_offsets = unpack_lists(encoded_chunks)
        token_cuts = id_offsets[np.searchsorted(self._bounds, self._cuts)]
        patches, id_buffers = [], [ids]
        pending = np.arange(len(self._cuts))
        for window_words in _REACHES:
            cuts = self._cuts[pending]
            byte_starts = self._edges[np.searchsorted(self._edges, cuts) - window_words]
            byte_stops = self._edges[
                np.searchsorted(self._edges, cuts, "right") + window_words - 1
            ]
            left, left_offsets = unpack_lists(
                tokenizer.encode(self._spans(byte_starts, cuts))
            )
            right, right_offsets = unpack_lists(
                tokenizer.encode(self._spans(cuts, byte_stops))
            )
            joint, joint_offsets = unpack_lists(
                tokenizer.encode(self._spans(byte_starts, byte_stops))
            )
            begin = token_cuts[pending] - np.diff(left_offsets)
            end = token_cuts[pending] + np.diff(right_offsets)
            is_valid = (
                (begin < token_cuts[pending])
                & (token_cuts[pending] < end)
                & (np.diff(joint_offsets) > 0)
            )
            is_valid &= _matches_at(ids, begin, left, left_offsets) & _matches_at(
                ids, token_cuts[pending], right, right_offsets
            )
            is_valid[is_valid] = (
                joint[joint_offsets[:-1][is_valid]] == ids[begin[is_valid]]
            ) & (joint[joint_offsets[1:][is_valid] - 1] == ids[end[is_valid] - 1])
            patches.append(
                _build_patches(begin, end, joint_offsets + sum(map(len, id_buffers)))[
                    is_valid
                ]
            )
            id_buffers.append(joint)
            pending = pending[~is_valid]

        text_offsets = id_offsets[np.searchsorted(self._bounds, self._offsets)]
        patched_ids = _apply(
            np.concatenate(id_buffers), text_offsets, np.concatenate(patches)
        )
        failed_rows = distinct(np.searchsorted(self._offsets, self._cuts[pending]) - 1)
        if not len(failed_rows):
            return patched_ids
        fallback_ids = tokenizer.encode(
            self._spans(self._offsets[failed_rows], self._offsets[failed_rows + 1])
        )
        row_indices = np.arange(len(patched_ids))
        row_indices[failed_rows] = len(patched_ids) + np.arange(len(failed_rows))
        return pa.concat_arrays([patched_ids, fallback_ids]).take(row_indices)

    def _spans(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        return pack_bytes(
            self._data[concat_ranges(starts, stops - starts)],
            lengths_to_offsets(stops - starts),
        )


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of the `_HASH_WINDOW_BYTES` bytes ending at each position, by window doubling."""
    hashes, width = data.astype(np.uint32), 1
    while width < _HASH_WINDOW_BYTES:
        hashes[width:] += hashes[:-width] * np.uint32(
            pow(_ROLLING_BASE, width, 1 << 32)
        )
        width *= 2
    return hashes


def _matches_at(
    ids: np.ndarray, starts: np.ndarray, expected_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return whether each ragged row of `expected_ids` matches `ids` at the corresponding start position."""
    positions = concat_ranges(starts, np.diff(offsets))
    is_match = (positions >= 0) & (positions < len(ids))
    is_match[is_match] = ids[positions[is_match]] == expected_ids[is_match]
    return (
        np.bincount(offsets_to_row_indices(offsets)[~is_match], minlength=len(starts))
        == 0
    )


def _build_patches(
    begin: np.ndarray, end: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return one row per patch: the token range to replace, followed by the range of its replacement."""
    return np.column_stack([begin, end, offsets[:-1], offsets[1:]])


def _apply(
    id_buffer: np.ndarray, offsets: np.ndarray, patches: np.ndarray
) -> pa.ListArray:
    """Apply `patches` to the rows defined by `offsets`. `id_buffer` holds the original ids, then the replacements."""
    begin, end, new_begin, new_end = patches[np.argsort(patches[:, 0])].T
    starts = np.concatenate([[0], np.column_stack([new_begin, end]).ravel()])
    stops = np.concatenate([np.column_stack([begin, new_end]).ravel(), offsets[-1:]])
    shifts = lengths_to_offsets((new_end - new_begin) - (end - begin))
    return pack_lists(
        id_buffer[concat_ranges(starts, stops - starts)],
        offsets + shifts[np.searchsorted(begin, offsets)],
    )
