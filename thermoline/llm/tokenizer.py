"""A BPE tokenizer for use inside a task, which encodes each distinct word once."""

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from thermoline.llm.arrays import pack_bytes, pack_lists, unpack_bytes

MAX_CACHE_BYTES = 48 << 20

# What Python spends on one remembered word besides its bytes.
_CACHE_ENTRY_BYTES = 130
# Text with the constructs at which pre-tokenizers differ.
_PROBE_TEXT = (
    "It's  a (test),\n\n  of 1234 words, MixedCasÉ.   é ́ΣΑΣ  \t'll!? ?\r\n 日本 語 \n"
)
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The places in UTF-8 texts that no token crosses: their ends, and where a space or a stop follows a word.

    A space counts only after printable ASCII or a two-byte character from U+00C0 on, which rules out Unicode white
    space. A stop, such as a comma, counts only after an ASCII letter.
    """
    ends_word = (data > 0x20) & (data < 0x7F)
    ends_word[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_edge = np.zeros(len(data) + 1, bool)
    is_edge[1:-1] = ends_word[:-1] & (data[1:] == 0x20)
    stops = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    is_edge[stops + 1] = _IS_LETTER[data[stops]]
    is_edge[offsets] = True
    return np.flatnonzero(is_edge)


class WordwiseTokenizer:
    """Gives the ids that the `tokenizers` library gives for a `definition` in its JSON format.

    No special tokens are added, and nothing is truncated or padded. Tokenizers that merge across `word_edges`, or
    that treat the start of a text specially, are refused.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        last_id = max(self._library.get_vocab().values())
        self._tokens = pa.array(
            list(map(self._library.id_to_token, range(last_id + 1)))
        )

        added = self._library.get_added_tokens_decoder().values()
        self._spelling = (
            {}
            if any(token.content.strip().isalpha() for token in added)
            else self._plain_spelling()
        )
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_plain = re.compile(f" [{letters}]+" if letters else "").fullmatch

        contents = pa.array([token.content for token in added], pa.string())
        spans_words = len(find_word_boundaries(*unpack_bytes(contents))) > len(
            added
        ) + 1 or any(token.rstrip for token in added)
        expected = self._library.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if spans_words or self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            expected
        ]:
            raise ValueError(
                "This tokenizer does not encode words independently of each other."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each string, or of each binary in UTF-8."""
        data, offsets = unpack_bytes(texts)
        edges = find_word_boundaries(data, offsets)
        words = pack_bytes(data, edges).dictionary_encode()
        ids, word_offsets = unpack_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return pack_lists(
            ids.view(np.int32), word_offsets[np.searchsorted(edges, offsets)] // 4
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, with special tokens kept and unknown ids skipped."""
        if self._library.decoder is None and (pc.max(ids.flatten()).as_py() or 0) < len(
            self._tokens
        ):
            tokens = self._tokens.take(ids.flatten())
            if not tokens.null_count:
                return pc.binary_join(
                    pack_lists(tokens, ids.offsets.to_numpy() - ids.offsets[0].as_py()),
                    " ",
                )
        return pa.array(
            [
                self._library.decode(row, skip_special_tokens=False)
                for row in ids.to_pylist()
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each distinct word, packed into bytes."""
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words = words.to_numpy(zero_copy_only=False).tolist()
        merge = self._library.model.tokenize
        packed = list(map(self._known.get, words))
        for index in [index for index, ids in enumerate(packed) if ids is None]:
            word = words[index].decode()
            if self._is_plain(word):
                ids = [token.id for token in merge(word.translate(self._spelling))]
            else:
                ids = self._library.encode(word, add_special_tokens=False).ids
            packed[index] = self._known[words[index]] = array("i", ids).tobytes()
            self._known_bytes += len(word) + 4 * len(ids) + _CACHE_ENTRY_BYTES
        return pa.array(packed, pa.large_binary())

    def _plain_spelling(self) -> dict[int, str]:
        """What a leading space and each Latin letter have become when a word reaches the merges.

        Words of just these can skip normalising and pre-tokenizing, which is most of the library's work.
        """

        def prepared(word: str) -> str | None:
            normalizer = self._library.normalizer
            splitter = self._library.pre_tokenizer
            word = normalizer.normalize_str(word) if normalizer else word
            pieces = splitter.pre_tokenize_str(word) if splitter else []
            return (
                pieces[0][0]
                if len(pieces) == 1 and pieces[0][0].endswith("a")
                else None
            )

        start = prepared(" a")
        if not start or not prepared(" AaAAa"):
            return {}
        spelled = {ord(letter): prepared(f" a{letter}a") for letter in _LATIN_LETTERS}
        return {ord(" "): start[:-1]} | {
            code: word[len(start) : -1] for code, word in spelled.items() if word
        }
