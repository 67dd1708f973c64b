"""Test that chunked encoding exactly matches the tokenizers library's encoding of the full text."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import documents, table, text, build_rows_with_edge_cases
from tests.support import assert_same_rows, collect_rows
from thermoline.llm.arrays import releasing_memory
from thermoline.llm.bpe import decode_documents, encode_documents
from thermoline.llm.chunks import Chunks
from thermoline.llm.tokenizer import WordwiseTokenizer

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"     \n\t'!?.1aaseBΣİéÉ",
    "\u0301",
    "\u00a0",
    "\u0085",
    "\u2003",
    "\x1f",
]
TEXT_FRAGMENTS += ["'ll", "<|endoftext|>", "日本", "😀"]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def tokenizers_of(name):
    return Tokenizer.from_file(get_tokenizer_path(name)), WordwiseTokenizer(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )


def assert_chunked_encoding_matches(name, texts, mean_bytes):
    reference_tokenizer, tokenizer = tokenizers_of(name)
    chunks = Chunks(pa.array(texts, pa.string()), mean_bytes)
    expected = [
        reference_tokenizer.encode(value, add_special_tokens=False).ids
        for value in texts
    ]
    assert (
        chunks.join(tokenizer.encode(chunks.contents), tokenizer).to_pylist()
        == expected
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("mean_bytes", [32, 256])
def test_repairs_chunk_boundaries_in_adversarial_text(name, mean_bytes):
    rng = random.Random(mean_bytes)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 5, 3000])))
        for _ in range(150)
    ]
    assert len(Chunks(pa.array(texts), mean_bytes).contents) > len(texts) - texts.count(
        ""
    )
    assert_chunked_encoding_matches(name, texts, mean_bytes)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_matches_reference_for_latin_characters_in_any_position(name):
    assert_chunked_encoding_matches(
        name, [f"x {c} {c}a a{c} a{c}{c}É, {c}." for c in map(chr, range(0x250))], 64
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.sampled_from(TOKENIZER_FILES),
    st.lists(st.lists(st.text(max_size=6), max_size=150).map(" ".join), max_size=4),
)
def test_encoding_matches_reference_for_arbitrary_text(name, texts):
    assert_chunked_encoding_matches(name, texts, 64)


def test_chunk_boundaries_are_independent_of_passage_offset():
    chunks_a, chunks_b = (
        set(Chunks(pa.array([f"{text(seed, seed)} {text(1, 2000)}"]), 256).contents)
        for seed in (20, 333)
    )
    assert len(chunks_a & chunks_b) >= len(chunks_a) - 3 > 20


@pytest.mark.parametrize(
    "name, max_shared_bytes",
    [(TOKENIZER_FILES[0], 8 << 20), (TOKENIZER_FILES[1], 2000)],
)
def test_document_encoding_and_decoding_match_reference(spark, name, max_shared_bytes):
    reference_tokenizer, _ = tokenizers_of(name)
    rows = build_rows_with_edge_cases(
        [
            *(f"{text(i, i)} {text(0, 900)} <|endoftext|>" for i in range(9)),
            text(9, 30_000),
        ]
    )
    expected_ids = [
        reference_tokenizer.encode(value or "", add_special_tokens=False).ids
        for _, value in rows
    ]
    encoded_df = encode_documents(
        documents(spark, rows),
        get_tokenizer_path(name),
        decode=True,
        max_shared_bytes=max_shared_bytes,
    )
    expected = [
        (row[0], ids, reference_tokenizer.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, expected_ids)
    ]
    assert_same_rows(collect_rows(encoded_df), expected)


def test_byte_level_tokenizer_round_trips(spark):
    rows = build_rows_with_edge_cases([text(1, 500)])
    path = get_tokenizer_path("byte_bpe_50k.json")
    decoded_df = decode_documents(encode_documents(documents(spark, rows), path), path)
    assert_same_rows(
        collect_rows(decoded_df), [(doc_id, value or "") for doc_id, value in rows]
    )


def test_decoding_skips_invalid_token_ids(spark):
    encoded_df = table(
        spark,
        [(1, None), (2, [0, None, -1, 10**6, 1])],
        doc_id=pa.int64(),
        tokens=pa.list_(pa.int64()),
    )
    decoded_df = decode_documents(
        encoded_df.selectExpr("doc_id", "tokens AS ids"),
        get_tokenizer_path(TOKENIZER_FILES[0]),
    )
    assert_same_rows(collect_rows(decoded_df), [(1, ""), (2, '! "')])


def test_rejects_tokenizer_with_prepend_normalizer():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[1]))
    tokenizer.normalizer = normalizers.Prepend("_")
    with pytest.raises(ValueError):
        WordwiseTokenizer(tokenizer.to_str())


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(
        documents(spark, []), get_tokenizer_path(TOKENIZER_FILES[0])
    ).isEmpty()


def test_task_releases_freed_memory_to_os():
    def get_rss_mb():
        return (
            int(Path("/proc/self/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
            >> 20
        )

    retained_blocks = []

    def task(batches):
        # Retain a few blocks to fragment the heap so the allocator cannot trim it automatically.
        blocks = [b"x" * (50_000 + i) for i in range(4000)]
        retained_blocks.extend(blocks[99::100])
        yield from batches

    batches = [pa.record_batch({"text": ["kept"]})]
    baseline_rss_mb = get_rss_mb()
    assert list(releasing_memory(task)(batches)) == batches
    assert get_rss_mb() - baseline_rss_mb < 50
