"""Approximate nearest neighbours for all points in a low-dimensional unit cube.

Points are sorted along several randomly rotated and shifted space-filling curves, and compared with
nearby points in each ordering (Liao, Lopez and Leutenegger, 2001). Neighbours separated on one
curve tend to stay close on another. The cost per point is independent of density, because its
candidates depend only on its position along the curve.
"""

from collections.abc import Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from spinledger.operators.ordered import with_global_rank
from spinledger.sources.scratch import checkpoint

NUM_CURVES = 8
BITS_PER_AXIS = 16

# Each block of points is compared with itself and with a margin of points on either side.
BLOCK_SIZE = 128
SEARCH_MARGIN = 192

# Blocks per chunk. A task processes one chunk at a time, padded with margins from adjacent chunks.
RUNS_PER_STRETCH = 128


def nearest_neighbours(
    points: DataFrame, count: int, curves: int = NUM_CURVES
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each ``point``, keyed by string ``id``.

    Returns ``id``, ``rank``, ``neighbour`` and the exact Euclidean ``distance``.
    """
    points = checkpoint(points.select("id", "point"))
    num_points = max(points.count(), 1)
    margin = max(SEARCH_MARGIN, count)
    chunk_size = BLOCK_SIZE * RUNS_PER_STRETCH
    keyed_points = points.mapInArrow(
        partial(_add_curve_keys, curves),
        "id string, point array<double>, curve bigint, key binary",
    )
    position = col("place")
    bounds = greatest(position - margin, lit(0)), least(
        position + margin, lit(num_points - 1)
    )

    def search_chunk(key: tuple, chunk: pa.Table) -> pa.Table:
        start = key[1].as_py() * chunk_size
        return _find_local_neighbours(
            chunk, range(start, min(start + chunk_size, num_points)), count, margin
        )

    candidates = (
        with_global_rank(checkpoint(keyed_points), ["curve", "key", "id"])
        .select("id", "point", "curve", ((col("rank") - 1) % num_points).alias("place"))
        .withColumn(
            "stretch",
            explode(sequence(*[floor(bound / chunk_size) for bound in bounds])),
        )
        .groupBy("curve", "stretch")
        .applyInArrow(
            search_chunk,
            "id string, found array<struct<distance: double, neighbour: string>>",
        )
    )
    # Safe to collect: each id has only one short candidate list per curve.
    top_k = F.slice(
        sort_array(array_distinct(flatten(collect_list("found")))), 1, count
    )
    return (
        candidates.groupBy("id")
        .agg(top_k.alias("best"))
        .select("id", posexplode("best"))
        .select("id", (col("pos") + 1).alias("rank"), "col.neighbour", "col.distance")
    )


def _coordinates(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _add_curve_keys(
    curves: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for curve in range(curves):
            keys = _z_order_keys(_coordinates(batch), np.random.default_rng(curve))
            with_curve = batch.append_column("curve", pa.repeat(curve, batch.num_rows))
            yield with_curve.append_column("key", keys)


def _z_order_keys(points: np.ndarray, rng: np.random.Generator) -> pa.Array:
    """Compute Z-order keys by interleaving the bits of randomly rotated and shifted coordinates."""
    num_dims = points.shape[1]
    rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
    rotated = (points - 0.5) @ rotation / sqrt(num_dims) + 0.5
    cells = ((rotated + rng.random(num_dims)) * 2 ** (BITS_PER_AXIS - 1)).astype(
        np.uint32
    )
    bits = (
        cells[:, None, :] >> np.arange(BITS_PER_AXIS, dtype=np.uint32)[::-1, None] & 1
    )
    packed = np.packbits(bits.reshape(len(points), -1).astype(bool), axis=1)
    return pa.array(map(bytes, packed), pa.binary())


def _find_local_neighbours(
    chunk: pa.Table, query_positions: range, count: int, margin: int
) -> pa.Table:
    """Find neighbours for the rows at ``query_positions``; margin rows serve only as candidates."""
    (batch,) = chunk.sort_by("place").combine_chunks().to_batches()
    points = _coordinates(batch)
    count = min(count, batch.num_rows - 1)
    query_start = query_positions.start - batch["place"][0].as_py()
    queries = slice(query_start, query_start + len(query_positions))

    squared_norms = (points**2).sum(axis=1)
    nearest = np.empty((len(points), count), np.int64)
    for start in range(queries.start, queries.stop, BLOCK_SIZE):
        block = slice(start, start + BLOCK_SIZE)
        window = slice(max(start - margin, 0), block.stop + margin)
        # Squared distances minus the query's squared norm, which is constant within each row.
        partial_distances = squared_norms[window] - 2 * points[block] @ points[window].T
        np.fill_diagonal(partial_distances[:, start - window.start :], np.inf)
        nearest[block] = (
            window.start
            + np.argpartition(partial_distances, count - 1, axis=1)[:, :count]
        )

    nearest = nearest[queries]
    distances = np.linalg.norm(points[nearest] - points[queries, None, :], axis=2)
    pairs = pa.StructArray.from_arrays(
        [distances.ravel(), batch["id"].take(nearest.ravel())],
        ["distance", "neighbour"],
    )
    offsets = np.arange(len(nearest) + 1, dtype=np.int32) * count
    return pa.table(
        {"id": batch["id"][queries], "found": pa.ListArray.from_arrays(offsets, pairs)}
    )
