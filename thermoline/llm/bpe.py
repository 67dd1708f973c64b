"""BPE encoding and decoding, with an encoding cache for text chunks that repeat across documents.

Spark counts content-defined chunks by hash across the corpus. The most frequent chunks are encoded once and broadcast
as a size-limited cache. Each task looks up a chunk's token ids in the cache, encodes cache misses once per batch, and
re-encodes the chunk boundaries. Neither document texts nor token ids are shuffled.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.llm.arrays import release_memory, releasing_memory, slices
from thermoline.llm.chunks import Chunks
from thermoline.llm.frames import limit_arrow_batch_size, select_texts
from thermoline.llm.tokenizer import WordwiseTokenizer
from thermoline.llm.words import hash_values

_DECODE_BATCH_ROWS = 256
# Encoding keeps several 64-bit indices per token in memory, in addition to the tokenizer itself.
_ENCODE_BATCH_BYTES = 512 << 10


def encode_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    decode: bool = False,
    chunk_bytes: int = 256,
    max_shared_bytes: int = 8 << 20,
) -> DataFrame:
    """Encode each row into `doc_id` and `ids`, matching the `tokenizers` library with no special tokens added.

    If `decode` is true, the ids are also decoded into a `decoded` column in the same pass. `tokenizer_path` is a local
    JSON file whose contents are sent to the tasks. The broadcast cache holds at most `max_shared_bytes` of text;
    neither this limit nor `chunk_bytes` affects the output.

    Null or empty text produces no ids, long text is not truncated, and invalid UTF-8 is replaced with U+FFFD. `doc_id`
    is passed through and may be null or duplicated. Other columns are ignored. Empty input produces empty output.
    """
    tokenizer_json = _load_tokenizer_definition(tokenizer_path)
    texts_df = limit_arrow_batch_size(select_texts(documents_df)).withColumn(
        "text", F.make_valid_utf8("text")
    )
    cache = _encode_frequent_chunks(
        texts_df, tokenizer_json, chunk_bytes, max_shared_bytes
    )
    cached_chunks = cache["chunk"].combine_chunks().cast(pa.large_binary())
    cached_ids = cache["ids"].combine_chunks()

    @releasing_memory
    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordwiseTokenizer(tokenizer_json)
        for batch in slices(batches, _ENCODE_BATCH_BYTES):
            release_memory()
            chunks = Chunks(batch["text"], chunk_bytes)
            dict_array = chunks.contents.dictionary_encode()
            cache_indices = pc.index_in(dict_array.dictionary, cached_chunks)
            is_miss = cache_indices.is_null()
            parts = [
                cached_ids.take(cache_indices.drop_null()),
                tokenizer.encode(dict_array.dictionary.filter(is_miss)),
            ]
            positions = np.argsort(
                np.argsort(is_miss.to_numpy(zero_copy_only=False), kind="stable")
            )
            encoded_chunks = pa.concat_arrays(
                [part.cast(pa.list_(pa.int32())) for part in parts]
            )
            ids = chunks.join(
                encoded_chunks.take(positions[dict_array.indices.to_numpy()]), tokenizer
            )
            columns = {"doc_id": batch["doc_id"], "ids": ids}
            yield pa.record_batch(
                columns | {"decoded": tokenizer.decode(ids)} if decode else columns
            )

    return texts_df.mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>" + (", decoded string" if decode else ""),
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each (`doc_id`, `ids`) row into `doc_id` and `text`, matching `tokenizers` with special tokens preserved.

    A null or empty list decodes to an empty string. Null, negative and unknown ids are skipped. Other columns are
    ignored.
    """
    tokenizer_json = _load_tokenizer_definition(tokenizer_path)

    @releasing_memory
    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordwiseTokenizer(tokenizer_json)
        for batch in batches:
            for sub_batch in pa.table(batch).to_batches(_DECODE_BATCH_ROWS):
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"],
                        "text": tokenizer.decode(sub_batch["ids"]),
                    }
                )

    ids = F.filter(
        F.coalesce(F.col("ids").cast("array<int>"), F.array()),
        lambda token_id: token_id >= 0,
    )
    return encoded_df.select(F.col("doc_id").cast("long"), ids.alias("ids")).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def _load_tokenizer_definition(path: str) -> str:
    """Read and validate the tokenizer JSON, so that an unsupported tokenizer fails before any Spark job runs."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    WordwiseTokenizer(tokenizer_json)
    return tokenizer_json


def _encode_frequent_chunks(
    texts_df: DataFrame, tokenizer_json: str, chunk_bytes: int, max_bytes: int
) -> pa.Table:
    """Return a (`chunk`, `ids`) table of the most frequently repeated chunks, up to `max_bytes` of text in total."""

    @releasing_memory
    def hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            contents = Chunks(batch["text"], chunk_bytes).contents
            yield pa.record_batch(
                {
                    "key": hash_values(contents).view(np.int64),
                    "bytes": pc.binary_length(contents),
                }
            )

    repeated_df = (
        texts_df.mapInArrow(hash_chunks, "key long, bytes long")
        .groupBy("key", "bytes")
        .count()
        .filter("count > 1")
    )
    ranked_df = repeated_df.filter(F.col("bytes") <= max_bytes).orderBy(
        F.desc("count"), "key"
    )
    top_chunks = ranked_df.limit(max_bytes // chunk_bytes).toArrow()
    keys = (
        top_chunks["key"]
        .filter(np.cumsum(top_chunks["bytes"].to_numpy()) <= max_bytes)
        .combine_chunks()
    )

    @releasing_memory
    def extract_frequent_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            contents = Chunks(batch["text"], chunk_bytes).contents.unique()
            is_frequent = pc.is_in(hash_values(contents).view(np.int64), keys)
            yield pa.record_batch(
                {"chunk": contents.filter(is_frequent).cast(pa.binary())}
            )

    @releasing_memory
    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or WordwiseTokenizer(tokenizer_json)
            yield batch.append_column("ids", tokenizer.encode(batch["chunk"]))

    frequent_df = (
        (texts_df if len(keys) else texts_df.limit(0))
        .mapInArrow(extract_frequent_chunks, "chunk binary")
        .distinct()
    )
    # Each task has to load the tokenizer, so use only one task per MiB of cache capacity.
    return (
        frequent_df.repartition(1 + (max_bytes >> 20))
        .mapInArrow(encode_chunks, "chunk binary, ids array<int>")
        .toArrow()
    )
