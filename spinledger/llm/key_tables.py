"""Count text keys, such as words or byte n-grams, and sum their lookup values per document.

The key table grows with the corpus, so it is never collected to the driver. Only a bounded number
of the most frequent keys are broadcast. This removes most occurrences, including all hot keys, from
the join that looks up the remaining keys.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, log2

from spinledger.llm.frames import checkpoint_and_clean_shuffle
from spinledger.llm.words import to_list_array, chunk_batches

MAX_BROADCAST_KEYS = 1 << 19

# A task merges its buffered counts above this many keys, and flushes if over half this many remain.
_MAX_KEYS_PER_TASK = 1 << 20

# Maps an array of texts to their 64-bit keys (at least one per text) and per-text offsets.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each ``key`` across all texts (``uses``) and across ``training`` texts (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunk_batches(batches):
            for is_training in (True, False):
                mask = chunk["training"].to_numpy(zero_copy_only=False) == is_training
                if mask.any():
                    chunk_keys, _ = extract_keys(chunk["text"].filter(mask))
                    keys, uses = np.unique(chunk_keys, return_counts=True)
                    buffer.append((keys, uses, uses * is_training))
            if sum(len(keys) for keys, *_ in buffer) > _MAX_KEYS_PER_TASK:
                buffer = [_merge_key_counts(buffer)]
                if len(buffer[0][0]) > _MAX_KEYS_PER_TASK // 2:
                    yield pa.record_batch(buffer.pop(), names=["key", "uses", "count"])
        if buffer:
            yield pa.record_batch(
                _merge_key_counts(buffer), names=["key", "uses", "count"]
            )

    counts = texts.select("text", "training").mapInArrow(
        count_partition, "key long, uses long, count long"
    )
    return checkpoint_and_clean_shuffle(
        counts.groupBy("key").agg(
            *[F.sum(name).alias(name) for name in ("uses", "count")]
        )
    )


def _merge_key_counts(partial_counts: list[Sequence[np.ndarray]]) -> list[np.ndarray]:
    keys, *counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return [
        keys[group_starts],
        *(np.add.reduceat(values[order], group_starts) for values in counts),
    ]


def sum_over_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    key_table: DataFrame,
    value_cols: Sequence[str],
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``n_keys`` and the sums of ``value_cols`` over the keys of each distinct ``doc_id``.

    ``key_table`` must be materialized and have one row, including ``uses``, per ``key`` in the texts.
    """
    frequent = (
        _get_most_frequent_keys(key_table, broadcast_keys)
        .select("key", *value_cols)
        .toArrow()
    )
    # Append a zero so that lookup misses (index -1) add nothing to the sums.
    value_arrays = [np.append(frequent[name].to_numpy(), 0.0) for name in value_cols]
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (frequent["key"].to_numpy(), value_arrays)
    )

    def sum_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_keys, frequent_values = broadcast_lookup.value
        index = pd.Index(frequent_keys)
        for chunk in chunk_batches(batches):
            keys, offsets = extract_keys(chunk["text"])
            lookup_indices = index.get_indexer(keys)
            rare_indices = np.flatnonzero(lookup_indices < 0)
            sums = [
                np.add.reduceat(column[lookup_indices], offsets[:-1])
                for column in frequent_values
            ]
            rare_keys = to_list_array(
                keys[rare_indices], np.searchsorted(rare_indices, offsets)
            )
            yield pa.record_batch(
                [chunk["doc_id"], np.diff(offsets), rare_keys, *sums],
                names=["doc_id", "n_keys", "rare_keys", *value_cols],
            )

    schema = "doc_id long, n_keys long, rare_keys array<long>"
    schema += "".join(f", {name} double" for name in value_cols)
    partial_sums = texts.select("doc_id", "text").mapInArrow(
        sum_frequent_values, schema
    )
    partial_sums = checkpoint_and_clean_shuffle(partial_sums.dropDuplicates(["doc_id"]))
    rare_values = partial_sums.select("doc_id", explode("rare_keys").alias("key")).join(
        key_table, "key"
    )
    combined = partial_sums.unionByName(
        rare_values.select("doc_id", *value_cols), allowMissingColumns=True
    )
    return combined.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in ("n_keys", *value_cols)]
    )


def _get_most_frequent_keys(key_table: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``uses``, using a log-scale histogram."""
    log_bin = floor(4 * log2("uses"))
    for bin_index, n_keys in sorted(
        key_table.groupBy(log_bin).count().collect(), reverse=True
    ):
        if (limit := limit - n_keys) < 0:
            return key_table.where(log_bin > bin_index)
    return key_table
