"""Cross-document substring deduplication using Rabin-Karp hashes of sliding word windows.

Windows are hashed and partitioned by hash, so all occurrences of a window are compared in one
shard. Each task first deduplicates its own documents, so a very common passage is shuffled once
per input chunk instead of once per copy. Duplicate windows are then repartitioned by document.
Both shuffles pack windows into columnar blocks (``parcels``) at about ten bytes per window, and
the texts themselves are shuffled only once.

A window is identified by a 64-bit hash within its shard, and a second hash selects the shard.
Shard size is bounded, so the per-window collision probability stays below 1e-12 for any corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from spinledger.llm.frames import checkpoint_and_clean_shuffle, select_texts
from spinledger.llm.words import (
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    group_sums,
    splitmix64,
    chunk_batches,
    concat_ranges,
)
from spinledger.session import get_shuffle_partitions

# Bytes of text whose windows a task holds in memory at once, on either side of the shuffle.
SHARD_BYTES = 5 << 20

# Above this many shards, each task processes several shards sequentially.
MAX_TASKS = 100_000

_SHARD_BASE = 0xD1342543DE82EF95

# Packed columns of a shuffle block. A block with null hashes contains known duplicate windows.
_PACKED_DTYPES = {"hashes": np.uint64, "doc_ids": np.int64, "starts": np.int32}
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32()} | dict.fromkeys(_PACKED_DTYPES, pa.binary())
)
_REPORT_SCHEMA = (
    "n_words long, n_removed long, spans array<struct<first_word long, n_words long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    report: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``docs`` with duplicate passages removed from ``text``.

    A word is removed if it is in a sequence of ``window`` words that also occurs in a document with
    a smaller ``doc_id``. Matching is exact and uses the original input. Overlapping and adjacent
    windows merge into maximal spans, each removed with its trailing whitespace; the remaining text
    keeps its formatting. ``report`` names a struct column to add or replace, containing
    ``n_words``, ``n_removed`` and the removed ``spans``, whose ``first_word`` is zero-based.

    Duplicates within a document, or between rows with the same id, are not removed. Null text
    becomes empty, and text shorter than the window is unchanged. All other columns pass through.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    # Sort so that a retried task produces the same chunks and emits the same windows.
    sorted_texts = select_texts(docs).sortWithinPartitions("doc_id")
    duplicates = checkpoint_and_clean_shuffle(
        _find_repeated_windows(sorted_texts, window, shard_bytes)
    )
    rows = select_texts(docs, struct("*").withField("text", lit("")).alias("row"))
    schema = StructType([*rows.select("row", "text").schema])
    schema.add("report", StructType.fromDDL(_REPORT_SCHEMA))
    deduplicated = rows.join(duplicates, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_spans, window=window), schema
    )

    row = col("row").withField("text", col("text"))
    row = row.withField(report, col("report")) if report else row
    return deduplicated.select(row.alias("row")).select("row.*")


def _find_repeated_windows(
    texts: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return, per ``doc_id``, the ``positions`` of at least one copy of each duplicate window."""
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    shards = max(
        total_bytes // shard_bytes + 1, get_shuffle_partitions(texts.sparkSession)
    )
    emit_windows = partial(
        _emit_window_blocks, window=window, shards=shards, piece_bytes=shard_bytes
    )

    def group_by_shard(parcels: DataFrame) -> GroupedData:
        return parcels.repartitionById(min(shards, MAX_TASKS), "shard").groupBy("shard")

    def emit_duplicates(parcels: pa.Table) -> pa.Table:
        return _emit_duplicate_blocks(parcels, shards)

    windows = texts.mapInArrow(emit_windows, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA))
    duplicates = group_by_shard(windows).applyInArrow(emit_duplicates, windows.schema)
    return group_by_shard(duplicates).applyInArrow(
        _merge_duplicate_positions, "doc_id long, positions array<int>"
    )


def _enumerate_windows(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and starting word index of each window."""
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )
    return words.rows[window_starts], window_starts


def _mark_duplicates(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a duplicate mask and, per hash, the index of one occurrence with the smallest id.

    An occurrence is a duplicate if its hash also appears in a document with a smaller id.
    """
    codes, unique_hashes = pd.factorize(hashes)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    originals = np.empty(len(unique_hashes), np.int64)
    originals[codes[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    return is_duplicate, originals


def _emit_window_blocks(
    batches: Iterator[pa.RecordBatch], window: int, shards: int, piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, piece_bytes):
        hashed_windows = (
            _hash_windows(subchunk, window, shards)
            for subchunk in chunk_batches([chunk])
        )
        shard_ids, hashes, doc_ids, starts = map(np.concatenate, zip(*hashed_windows))
        is_duplicate, originals = _mark_duplicates(hashes, doc_ids)
        yield _pack_blocks_by_document(
            doc_ids[is_duplicate], starts[is_duplicate], shards
        )
        yield _pack_shuffle_blocks(
            shard_ids[originals],
            hashes[originals],
            doc_ids[originals],
            starts[originals],
        )


def _emit_duplicate_blocks(parcels: pa.Table, shards: int) -> pa.Table:
    known_duplicates = parcels.filter(parcels["hashes"].is_null())
    candidates = parcels.drop_null()
    hashes, doc_ids, starts = (_unpack(candidates, name) for name in _PACKED_DTYPES)
    is_duplicate, _ = _mark_duplicates(hashes, doc_ids)
    new_duplicates = _pack_blocks_by_document(
        doc_ids[is_duplicate], starts[is_duplicate], shards
    )
    return pa.concat_tables(
        [known_duplicates.cast(_SHUFFLE_BLOCK_SCHEMA), pa.table(new_duplicates)]
    )


def _merge_duplicate_positions(parcels: pa.Table) -> pa.Table:
    doc_ids, counts, starts = _group_by_document(
        _unpack(parcels, "doc_ids"), _unpack(parcels, "starts")
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "positions": to_list_array(starts, counts_to_offsets(counts)),
        }
    )


def _group_by_document(
    doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the unique document ids, their distinct start counts and the deduplicated starts."""
    codes, unique_doc_ids = pd.factorize(doc_ids)
    keys = np.sort(codes << 32 | starts)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return unique_doc_ids, np.bincount(keys >> 32), keys.astype(np.int32)


def _hash_windows(
    chunk: pa.RecordBatch, window: int, shards: int
) -> tuple[np.ndarray, ...]:
    """Return the shard id, hash, document id and position of every window."""
    words = TokenizedTexts(chunk["text"])
    rows, window_starts = _enumerate_windows(words, window)
    return (
        _assign_shards(words.span_hashes(window_starts, window, _SHARD_BASE), shards),
        words.span_hashes(window_starts, window),
        chunk["doc_id"].to_numpy()[rows],
        (window_starts - words.bounds[rows]).astype(np.int32),
    )


def _assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))


def _pack_blocks_by_document(
    doc_ids: np.ndarray, starts: np.ndarray, shards: int
) -> pa.RecordBatch:
    unique_doc_ids, counts, starts = _group_by_document(doc_ids, starts)
    shard_ids = _assign_shards(splitmix64(unique_doc_ids), shards)
    return _pack_shuffle_blocks(
        shard_ids.repeat(counts), None, unique_doc_ids.repeat(counts), starts
    )


def _pack_shuffle_blocks(
    shard_ids: np.ndarray, *columns: np.ndarray | None
) -> pa.RecordBatch:
    """Pack the column values into one row per destination shard."""
    order = np.argsort(shard_ids, kind="stable")
    unique_shard_ids, counts = np.unique(shard_ids[order], return_counts=True)
    null_column = pa.nulls(len(unique_shard_ids), pa.binary())
    packed = [
        null_column if values is None else _pack(values[order], counts)
        for values in columns
    ]
    return pa.record_batch(
        [unique_shard_ids.astype(np.int32), *packed], schema=_SHUFFLE_BLOCK_SCHEMA
    )


def _iter_byte_planes(
    values: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a view of each byte plane of ``values`` and its indices in blocks of ``counts`` values.

    A block stores all first bytes, then all second bytes and so on, which compresses well in the
    shuffle. There is no per-block loop, because blocks get smaller as the shard count grows.
    """
    byte_indices = concat_ranges(
        counts_to_offsets(counts)[:-1] * values.itemsize, counts
    )
    strides = counts.repeat(counts)
    for plane in values.view(np.uint8).reshape(-1, values.itemsize).T:
        yield plane, byte_indices
        byte_indices += strides


def _pack(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    data = np.empty(values.nbytes, np.uint8)
    for plane, byte_indices in _iter_byte_planes(values, counts):
        data[byte_indices] = plane
    offsets = (counts_to_offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _unpack(parcels: pa.Table, name: str) -> np.ndarray:
    packed = parcels[name].cast(pa.binary()).combine_chunks()
    concatenated = pc.binary_join(
        to_list_array(packed, np.array([0, len(packed)])), b""
    )
    data = np.frombuffer(concatenated[0].as_buffer(), np.uint8)
    values = np.empty_like(data).view(_PACKED_DTYPES[name])
    for plane, byte_indices in _iter_byte_planes(
        values, pc.binary_length(packed).to_numpy() // values.itemsize
    ):
        plane[:] = data[byte_indices]
    return values


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = TokenizedTexts(chunk["text"])
        rows, span_starts, span_ends = _merge_windows_into_spans(
            words, chunk["positions"], window
        )
        span_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        spans = pa.StructArray.from_arrays(
            [span_starts - words.bounds[rows], span_ends - span_starts],
            ["first_word", "n_words"],
        )
        report = pa.StructArray.from_arrays(
            [
                words.counts,
                group_sums(span_ends - span_starts, span_offsets),
                to_list_array(spans, span_offsets),
            ],
            ["n_words", "n_removed", "spans"],
        )
        text = _strip_spans(words, rows, span_starts, span_ends, span_offsets)
        yield pa.record_batch({"row": chunk["row"], "text": text, "report": report})


def _merge_windows_into_spans(
    words: TokenizedTexts, positions: pa.ListArray, window: int
) -> tuple[np.ndarray, ...]:
    """Merge duplicate windows into maximal word spans and return their rows, starts and ends."""
    rows, window_starts = _enumerate_windows(words, window)
    flagged_rows = positions.value_parent_indices().to_numpy()
    flagged_starts = words.bounds[flagged_rows] + positions.flatten().to_numpy()
    is_flagged = np.zeros(len(words.starts), bool)
    is_flagged[flagged_starts[flagged_starts < words.bounds[flagged_rows + 1]]] = True

    # Only one occurrence of a window per text was shuffled, so find the others by hash.
    keys = (
        words.span_hashes(window_starts, window)
        + splitmix64(np.arange(len(positions)))[rows]
    )
    is_duplicate = (
        pd.Index(pd.unique(keys[is_flagged[window_starts]])).get_indexer(keys) >= 0
    )
    rows = rows[is_duplicate]
    window_starts = window_starts[is_duplicate]

    is_span_start = (np.diff(rows, prepend=-1) > 0) | (
        np.diff(window_starts, prepend=0) > window
    )
    return (
        rows[is_span_start],
        window_starts[is_span_start],
        window_starts[np.roll(is_span_start, -1)] + window,
    )


def _strip_spans(
    words: TokenizedTexts,
    rows: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    text_ends = words.offsets[1:] - 1
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends[rows]
    )
    boundaries = np.sort(
        np.concatenate([byte_starts, byte_ends, text_ends, text_ends + 1])
    )
    keep_mask = np.repeat(
        np.arange(len(boundaries)) % 2 == 0, np.diff(boundaries, prepend=0)
    )
    sizes = (
        text_ends
        - words.offsets[:-1]
        - group_sums(byte_ends - byte_starts, span_offsets)
    )
    buffers = map(
        pa.py_buffer, (counts_to_offsets(sizes).astype(np.int32), words.data[keep_mask])
    )
    return pa.StringArray.from_buffers(len(sizes), *buffers)
