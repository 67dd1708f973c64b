"""Substring deduplication by compacting the de Bruijn graph of a corpus.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a walk along its
edges. An edge is identified by its source: the document id and word position of its first occurrence.

1. Group edges by hash to map each duplicate occurrence to its source.
2. Join each node's incoming and outgoing edges to find where a walk diverges from its source's walk.
   The non-branching segments in between are the compacted paths.
3. Verify each path by comparing its words with those at its source. Paths that fail because of a hash collision are
   rechecked window by window using exact word comparison.
4. Remove the words covered by verified paths.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_bytes,
    mark_run_starts,
    slices,
    unpack_bytes,
)
from thermoline.llm.frames import (
    limit_arrow_batch_size,
    salted_join_groups,
    get_shuffle_partitions,
    store,
    select_texts,
)
from thermoline.llm.words import Words

# Edges are shuffled as packed records, one row per batch slice and bucket. Ids are big-endian so that their leading
# zero bytes are adjacent to those of the position, which improves shuffle compression.
_EDGE_DTYPE = np.dtype(
    [("key_low", "<u4"), ("key_high", "<u2"), ("position", "<i4"), ("doc_id", ">i8")]
)
_REPEAT_DTYPE = np.dtype(
    [("doc_id", "i8"), ("position", "i4"), ("source_id", "i8"), ("shift", "i4")]
)
_TEXT_BYTES_PER_BUCKET = 4 << 20
_EDGES_AT_ONCE = 1 << 20
_SPANS_PER_ROW = 4096
_SPAN_COLUMNS = ["doc_id", "start", "stop"]
_SOURCE_SPAN_COLUMNS = ["source_id", "source_start", "source_stop"]


def remove_repeated_spans(
    documents: DataFrame, window: int = 50, key_bits: int = 48
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also appears in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the `removed` word ranges (`start`, `stop`) and
    `text`, the remaining words joined by single spaces. Words are split on ASCII whitespace, and windows are matched
    against the original input. Only `key_bits` bits of each hash are shuffled; fewer bits mean more collisions to
    resolve in step 3, but do not change the result.

    Null texts have no words, texts shorter than the window keep all their words, and long texts are not truncated.
    Duplicates within a document, or between rows with the same id, do not trigger removal. Rows with a null id keep all
    their words and are never used as a source. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1 or not 1 <= key_bits <= 48:
        raise ValueError(
            "The window must be positive, and key_bits must lie between 1 and 48."
        )
    texts = limit_arrow_batch_size(select_texts(documents))
    texts_with_id = texts.dropna(subset="doc_id")
    paths = store(
        _compact_paths(
            store(_find_repeated_edges(texts_with_id, window, key_bits)), window
        )
    )
    spans = _verify_spans(paths, texts_with_id, window)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "stop", "digest")).alias("spans")
    )
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start int, stop int>>, text binary"
    deduplicated = texts.join(store(spans_by_doc), "doc_id", "left").mapInArrow(
        partial(_remove_spans, window), schema
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _find_repeated_edges(texts: DataFrame, window: int, key_bits: int) -> DataFrame:
    """Step 1: find candidate duplicates, matching (`doc_id`, `position`) to (`source_id`, `position` + `shift`)."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        total_bytes // _TEXT_BYTES_PER_BUCKET + 1,
        get_shuffle_partitions(texts.sparkSession),
    )
    packed = texts.mapInArrow(
        partial(_pack_edges_by_bucket, window, key_bits, buckets),
        "bucket long, edges binary, repeats binary",
    )
    return packed.groupBy("bucket").applyInArrow(
        _find_sources, "doc_id long, position int, source_id long, shift int"
    )


def _pack_edges_by_bucket(
    window: int, key_bits: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack edges by hash bucket, deduplicating within each slice so that frequent passages do not cause skew.

    Later documents in the slice use the first occurrence as their source. These repeats are distributed evenly across
    the slice's buckets.
    """
    for batch in slices(batches):
        batch = batch.sort_by("doc_id")
        hashes, offsets, first_idx = _find_first_occurrences(
            Words(batch["text"]), window
        )
        row_idx = offsets_to_row_indices(offsets)
        edge_idx = np.arange(len(hashes))
        ids = batch["doc_id"].to_numpy()[row_idx]
        positions = edge_idx - offsets[row_idx]

        # Another row with the same id cannot be a source, so also emit edges that it contains at a different position.
        is_same_id_repeat = (
            (row_idx[first_idx] != row_idx)
            & (ids[first_idx] == ids)
            & (positions[first_idx] != positions)
        )
        emit_idx = np.flatnonzero((first_idx == edge_idx) | is_same_id_repeat)
        bucket = (hashes[emit_idx] % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        emit_idx = emit_idx[np.argsort(bucket, kind="stable")]
        used_buckets, counts = np.unique(bucket, return_counts=True)
        keys = hashes[emit_idx] >> (64 - key_bits)
        edges = np.rec.fromarrays(
            [keys & 0xFFFFFFFF, keys >> 32, positions[emit_idx], ids[emit_idx]],
            _EDGE_DTYPE,
        )

        repeat_idx = np.flatnonzero(ids[first_idx] != ids)
        repeats = _build_repeat_records(
            ids, positions, repeat_idx, first_idx[repeat_idx]
        )
        repeat_offsets = np.linspace(0, len(repeats), len(used_buckets) + 1).astype(
            np.int64
        )
        columns = [
            used_buckets.astype(np.int64),
            _to_binary(edges, lengths_to_offsets(counts)),
            _to_binary(repeats, repeat_offsets),
        ]
        yield pa.record_batch(columns, ["bucket", "edges", "repeats"])


def _find_sources(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream a bucket and yield its repeats, retaining only each edge's earliest occurrence to limit memory use."""
    buffer, n_buffered, limit = [], 0, _EDGES_AT_ONCE
    for batch in bucket:
        yield _to_batch(_from_binary(batch["repeats"], _REPEAT_DTYPE))
        buffer.append(_from_binary(batch["edges"], _EDGE_DTYPE))
        n_buffered += len(buffer[-1])
        if n_buffered > limit:
            earliest, repeats = _split_repeats(np.concatenate(buffer))
            buffer = [earliest]
            n_buffered = len(earliest)
            limit = len(earliest) + _EDGES_AT_ONCE
            yield _to_batch(repeats)
    yield _to_batch(_split_repeats(np.concatenate(buffer))[1])


def _split_repeats(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest occurrence of each edge, and repeat records that map the other occurrences to it."""
    keys = edges["key_high"].astype(np.uint64) << 32 | edges["key_low"]
    order = np.argsort(keys)
    is_run_start = mark_run_starts(keys[order])
    nonunique_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
    keys = keys[nonunique_idx]
    ids = edges["doc_id"][nonunique_idx].astype(np.int64)
    positions = edges["position"][nonunique_idx]

    order = np.lexsort((positions, ids, keys))
    is_source = mark_run_starts(keys[order])
    repeat_idx = order[~is_source]
    source_idx = order[is_source][np.cumsum(is_source) - 1][~is_source]
    return np.delete(edges, nonunique_idx[repeat_idx]), _build_repeat_records(
        ids, positions, repeat_idx, source_idx
    )


def _compact_paths(edges: DataFrame, window: int) -> DataFrame:
    """Step 2: merge consecutive edges into maximal paths, each returned as a word span and its source span.

    A node is internal to a path if it has both an incoming and an outgoing edge with the same source and shift. The
    remaining nodes alternate between path starts and path ends.
    """
    path_keys = ["doc_id", "source_id", "shift"]
    outgoing = edges.selectExpr(*path_keys, "position AS node", "true AS leaves")
    incoming = edges.selectExpr(*path_keys, "position + 1 AS node", "true AS enters")
    endpoints = (
        outgoing.join(incoming, [*path_keys, "node"], "full")
        .filter("leaves IS NULL OR enters IS NULL")
        .distinct()
    )
    stop = (
        F.lead("node").over(Window.partitionBy(path_keys).orderBy("node")) + window - 1
    )
    paths = endpoints.select(
        *path_keys, F.col("node").alias("start"), stop.alias("stop"), "leaves"
    ).filter("leaves")
    return paths.selectExpr(
        *_SPAN_COLUMNS,
        "source_id",
        "start + shift AS source_start",
        "stop + shift AS source_stop",
    )


def _verify_spans(paths: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Step 3: return the spans confirmed to appear in a document with a smaller id, with their SHA-256 digests."""
    span_counts = (
        paths.select(_SPAN_COLUMNS)
        .union(paths.select(_SOURCE_SPAN_COLUMNS))
        .groupBy(_SPAN_COLUMNS)
        .agg(F.count("*").alias("n_rows"))
    )
    chunk_id = F.floor(
        F.row_number().over(Window.partitionBy("doc_id").orderBy("start", "stop"))
        / _SPANS_PER_ROW
    )
    span_chunks = span_counts.withColumn("part", chunk_id).groupBy("doc_id", "part")
    span_chunks = store(
        span_chunks.agg(
            F.collect_list(F.struct("start", "stop", "n_rows")).alias("spans")
        )
    )
    schema = "doc_id long, start int, stop int, n_rows long, digest binary"
    digests = store(
        texts.join(span_chunks, "doc_id").mapInArrow(_digest_spans, schema).distinct()
    )

    path_digests = paths.join(digests.drop("n_rows"), _SPAN_COLUMNS)
    digest_pairs = store(
        salted_join_groups(
            path_digests,
            digests.toDF(*_SOURCE_SPAN_COLUMNS, "n_rows", "source_digest"),
            _SOURCE_SPAN_COLUMNS,
            "doc_id",
        )
    )
    verified = digest_pairs.filter(
        "digest = source_digest AND source_id < doc_id"
    ).select(*_SPAN_COLUMNS, "digest")
    mismatched = digest_pairs.filter("(digest = source_digest) IS NOT TRUE")
    return (
        verified
        if mismatched.isEmpty()
        else verified.union(_resolve_hash_collisions(mismatched, texts, window))
    )


def _digest_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        digests = []
        for text, spans in zip(
            batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()
        ):
            words = text.split()
            digests += [_digest(words, span) for span in spans]
        ids = np.repeat(
            batch["doc_id"].to_numpy(), batch["spans"].value_lengths().to_numpy()
        )
        columns = [
            ids,
            *batch["spans"].flatten().flatten(),
            pa.array(digests, pa.binary()),
        ]
        yield pa.record_batch(columns, [*_SPAN_COLUMNS, "n_rows", "digest"])


def _resolve_hash_collisions(
    mismatched: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Find true duplicates by grouping the windows of mismatched paths and their sources by exact text.

    A hash collision maps every occurrence of a window to the wrong source, so the true source is among these windows.
    """
    spans = (
        mismatched.select(_SPAN_COLUMNS)
        .union(mismatched.select(_SOURCE_SPAN_COLUMNS))
        .distinct()
    )
    starts = spans.select(
        "doc_id", F.explode(F.sequence("start", F.col("stop") - window)).alias("start")
    )
    starts = store(starts.groupBy("doc_id").agg(F.collect_set("start").alias("starts")))

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for doc_id, text, candidate_starts in zip(
                batch["doc_id"], batch["text"].cast(pa.binary()), batch["starts"]
            ):
                words = text.as_py().split()
                if valid_starts := [
                    start
                    for start in candidate_starts.as_py()
                    if start + window <= len(words)
                ]:
                    window_texts = [
                        b" ".join(words[start : start + window])
                        for start in valid_starts
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": pa.repeat(doc_id, len(window_texts)),
                            "start": valid_starts,
                            "words": window_texts,
                        }
                    )

    windows = store(
        texts.join(starts, "doc_id").mapInArrow(
            extract_windows, "doc_id long, start long, words binary"
        )
    )
    sources = store(
        windows.groupBy("words").agg(
            F.min("doc_id").alias("source_id"), F.count("*").alias("n_rows")
        )
    )
    repeats = salted_join_groups(windows, sources, ["words"], "doc_id").filter(
        "source_id < doc_id"
    )
    return repeats.selectExpr(
        "doc_id", "int(start)", f"int(start + {window})", "unhex(sha2(words, 256))"
    )


def _remove_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Step 4: remove the words covered by verified spans."""
    ranges_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    for batch in slices(batches):
        has_spans = batch["spans"].is_valid()
        _, offsets, first_idx = _find_first_occurrences(
            Words(batch["text"].filter(has_spans)), window
        )
        edge_ids = iter(np.split(first_idx, offsets[1:-1]))
        rows = []
        for text, spans in zip(
            batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()
        ):
            kept_words, removed_ranges = (words := text.split()), []
            if spans is not None:
                is_covered = _mark_covered_words(words, spans, next(edge_ids), window)
                bounds = np.flatnonzero(
                    np.diff(is_covered, prepend=False, append=False)
                ).tolist()
                kept_words = list(compress(words, (~is_covered).tolist()))
                removed_ranges = list(zip(bounds[::2], bounds[1::2]))
            rows.append(
                (
                    len(words),
                    len(words) - len(kept_words),
                    removed_ranges,
                    b" ".join(kept_words),
                )
            )
        n_words, n_removed, removed_ranges, texts = map(list, zip(*rows))
        columns = [
            batch["doc_id"],
            n_words,
            n_removed,
            pa.array(removed_ranges, ranges_type),
            texts,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_words", "n_removed", "removed", "text"]
        )


def _mark_covered_words(
    words: list[bytes], spans: list[dict], edge_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the words covered by the spans' edges, wherever those edges occur in the document."""
    on_path = np.zeros(len(edge_ids), bool)
    for span in spans:
        if _digest(words, span) == span["digest"]:
            on_path[span["start"] : span["stop"] - window + 1] = True
    starts = np.flatnonzero(np.isin(edge_ids, edge_ids[on_path]))
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0


def _find_first_occurrences(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window hashes, each text's window offsets, and the index of each window's first occurrence."""
    hashes, offsets = words.window_hashes(window)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    # Dictionary codes are assigned in order of first appearance.
    first_idx = np.flatnonzero(mark_run_starts(np.maximum.accumulate(codes)))[codes]
    window_starts = (
        np.arange(len(hashes))
        + (words.offsets - offsets)[offsets_to_row_indices(offsets)]
    )
    repeat_idx = np.flatnonzero(first_idx != np.arange(len(hashes)))
    repeat_starts = window_starts[repeat_idx]
    source_starts = window_starts[first_idx[repeat_idx]]
    for word_offset in range(window):
        collision_idx = repeat_idx[
            words.codes[repeat_starts + word_offset]
            != words.codes[source_starts + word_offset]
        ]
        first_idx[collision_idx] = collision_idx
    return hashes, offsets, first_idx


def _build_repeat_records(
    ids: np.ndarray,
    positions: np.ndarray,
    repeat_idx: np.ndarray,
    source_idx: np.ndarray,
) -> np.ndarray:
    columns = [
        ids[repeat_idx],
        positions[repeat_idx],
        ids[source_idx],
        positions[source_idx] - positions[repeat_idx],
    ]
    return np.rec.fromarrays(columns, _REPEAT_DTYPE)


def _digest(words: list[bytes], span: dict) -> bytes | None:
    return (
        sha256(b" ".join(words[span["start"] : span["stop"]])).digest()
        if span["stop"] <= len(words)
        else None
    )


def _to_binary(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pack_bytes(
        np.asarray(records).view(np.uint8), offsets * records.itemsize
    ).cast(pa.binary())


def _from_binary(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    return unpack_bytes(values)[0].view(dtype)


def _to_batch(records: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )
