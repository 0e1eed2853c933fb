"""Exact top-k item similarity by co-occurrence, without materialising every pair in a basket.

Items are hash-partitioned into blocks. A basket's item list is shuffled once to each block that
contains one of its items, where a task counts co-occurrences in batches (strips) and emits only each
item's top partners. A basket of n items therefore produces about n rows, whatever the block count.
A block skewed by a hot item is split by partner into tiles according to its measured load, and very
long lists are shuffled in segments.

The lists contain only integer IDs. IDs are assigned by descending basket count and then by name, so
an item's frequency can be derived from its ID. Names are joined back only for the top pairs.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from spinledger.operators.joins import skew_join
from spinledger.operators.ordered import with_global_rank
from spinledger.operators.picking import top_n_per_key
from spinledger.sources.scratch import checkpoint

# Target sizes: items held in memory per tile, and co-occurrences counted per tile and per strip.
ITEMS_PER_TILE = 2_000_000
COUNTS_PER_TILE = 200_000_000
COUNTS_PER_STRIP = 50_000

ITEMS_PER_SEGMENT = 4096

# Above this many tiles, each task processes several.
MAX_TASKS = 100_000


def top_similar_items(
    basket_items: DataFrame,
    basket: Sequence[str],
    count: int,
    min_support: int,
    blocks: int | None = None,
) -> DataFrame:
    """Find the top ``count`` partners of each string ``item`` by Jaccard similarity of baskets.

    Returns ``item``, ``partner``, ``shared``, ``similarity`` and ``rank``. Pairs that share fewer
    than ``min_support`` baskets are excluded, and ties go to the smaller partner. The number of
    ``blocks`` is estimated from the data by default, and has no effect on the result.
    """
    basket_items = checkpoint(basket_items.select(*basket, "item").distinct())
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    ranked = with_global_rank(frequent_items, [desc("baskets"), "item"])
    frequencies = _Frequencies.of(ranked)
    id_type = "int" if frequencies.last_numbers.max(initial=0) < 2**31 else "bigint"
    item_ids = ranked.select(col("rank").cast(id_type).alias("number"), "item")

    basket_sizes = basket_items.groupBy(*basket).agg(F.count("*").alias("length"))
    basket_sizes = checkpoint(basket_sizes.filter("length > 1"))
    encoded = skew_join(basket_items, item_ids, ["item"], "inner").withColumn(
        "item", col("number")
    )
    members = skew_join(encoded.drop("number"), basket_sizes, basket, "inner")
    tile_lists, num_tiles = lists_for_tiles(
        checkpoint(members), basket, blocks or _block_count(basket_sizes)
    )

    def process_tile(table: pa.Table) -> pa.Table:
        left, right = (
            _Side.of(table[side], frequencies) for side in ("own", "partners")
        )
        # Request one extra partner to allow for the self-pair, which is filtered out later.
        return _top_partners_in_tile(
            left, right, table["count"].to_numpy(), count + 1, min_support
        )

    candidates = (
        # Tiles are compute-heavy for their size, so partitions must not be sized by bytes.
        tile_lists.repartition(min(num_tiles, MAX_TASKS), "block", "part")
        .groupBy("block", "part")
        .applyInArrow(
            process_tile, f"a {id_type}, b {id_type}, shared bigint, similarity double"
        )
    )
    pairs = skew_join(
        candidates.filter("a != b"), item_ids.toDF("b", "partner"), ["b"]
    ).drop("b")
    top_pairs = top_n_per_key(pairs, ["a"], [desc("similarity"), "partner"], count)
    decoded = top_pairs.join(item_ids.toDF("a", "item"), "a", "left")
    return decoded.select("item", "partner", "shared", "similarity", "rank")


def lists_for_tiles(
    members: DataFrame, basket: Sequence[str], blocks: int
) -> tuple[DataFrame, int]:
    """Return each tile's per-basket ``own`` and ``partners`` item lists, and the number of tiles.

    ``members`` has one row per basket and ``item``, with the basket's ``length``.
    """
    sorted_items = sort_array(collect_list("item"))
    block = pmod(xxhash64("item"), lit(blocks)).alias("block")
    block_items = checkpoint(
        members.groupBy(*basket, "length", block).agg(sorted_items.alias("own"))
    )
    num_pairs = col("length").cast("double") * size("own")
    load = greatest(
        F.sum("length") / ITEMS_PER_TILE, F.sum(num_pairs) / COUNTS_PER_TILE
    )
    tile_counts = checkpoint(
        block_items.groupBy("block").agg(ceil(load).alias("parts"))
    )

    num_segments = ceil(col("length") / ITEMS_PER_SEGMENT)
    segment = pmod(F.hash("item"), num_segments).alias("segment")
    partner_lists = members.groupBy(*basket, segment).agg(
        sorted_items.alias("partners")
    )
    block_segments = skew_join(block_items, tile_counts, ["block"]).withColumn(
        "segment", explode(sequence(lit(0), num_segments - 1))
    )

    def assign_tile(partner: Column) -> Column:
        return pmod(xxhash64("block", partner), "parts")

    joined = block_segments.join(partner_lists, [*basket, "segment"])
    single_tile = joined.filter("parts = 1").selectExpr(
        "block", "0L AS part", "own", "partners", "1L AS count"
    )
    multi_tile = (
        joined.filter("parts > 1")
        .withColumn("part", explode(array_distinct(transform("partners", assign_tile))))
        .withColumn(
            "partners", F.filter("partners", lambda x: assign_tile(x) == col("part"))
        )
        # Hot items produce the same short lists in many baskets, so deduplicate them with a count.
        # This costs an extra shuffle, which single-tile blocks can skip.
        .groupBy("block", "part", "own", "partners")
        .count()
    )
    return (
        single_tile.union(multi_tile),
        tile_counts.agg(F.sum("parts")).first()[0] or 1,
    )


def _block_count(basket_sizes: DataFrame) -> int:
    """Choose a block count of at least one per core, averaging at most half a tile per block."""
    length = col("length").cast("double")
    histogram = basket_sizes.groupBy(ceil(log2(length))).agg(
        F.sum(length), F.sum(length**2)
    )
    totals = [(items, pairs) for _, items, pairs in histogram.collect()]

    def estimate_tiles(blocks: int) -> float:
        shuffled_items = sum(min(pairs, blocks * items) for items, pairs in totals)
        return max(
            shuffled_items / ITEMS_PER_TILE,
            sum(pairs for _, pairs in totals) / COUNTS_PER_TILE,
        )

    blocks = basket_sizes.sparkSession.sparkContext.defaultParallelism
    while 2 * estimate_tiles(blocks) > blocks:
        blocks *= 2
    return blocks


class _Frequencies(NamedTuple):
    """Run-length encoded item frequencies: each distinct ``baskets`` count and its last item ID.

    Distinct frequencies sum to at most the n input rows, so there are fewer than sqrt(2n) of them.
    """

    last_numbers: np.ndarray
    baskets: np.ndarray

    @classmethod
    def of(cls, ranked: DataFrame) -> "_Frequencies":
        runs = (
            ranked.groupBy("baskets")
            .agg(F.max("rank").alias("last"))
            .select("last", "baskets")
        )
        return cls(*np.array(sorted(runs.collect()), np.int64).reshape(-1, 2).T)

    def baskets_of(self, items: np.ndarray) -> np.ndarray:
        return self.baskets[self.last_numbers.searchsorted(items)]


class _Side(NamedTuple):
    """One list column of a tile, flattened and dictionary-encoded against its sorted ``items``."""

    items: np.ndarray
    baskets: np.ndarray
    members: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lists: pa.ChunkedArray, frequencies: _Frequencies) -> "_Side":
        item_ids = pc.list_flatten(lists)
        items = np.sort(pc.unique(item_ids).to_numpy())
        members = pc.index_in(item_ids, pa.array(items)).to_numpy().astype(np.int64)
        lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
        starts = lengths.cumsum() - lengths
        return cls(items, frequencies.baskets_of(items), members, starts, lengths)

    def members_of(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated members of the given lists."""
        lengths = self.lengths[list_ids]
        ends = lengths.cumsum()
        offsets = self.starts[list_ids] - (ends - lengths)
        return self.members[np.arange(ends[-1]) + offsets.repeat(lengths)]


def _split_into_strips(
    left: _Side, right: _Side
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch ``left``'s (item, list) indices into strips of similar cost without splitting items."""
    sort_indices = left.members.argsort()
    items = left.members[sort_indices]
    list_ids = np.arange(len(left.lengths)).repeat(left.lengths)[sort_indices]
    strip_ids = np.bincount(items, right.lengths[list_ids]).cumsum() // COUNTS_PER_STRIP
    boundaries = np.flatnonzero(np.diff(strip_ids[items])) + 1
    return zip(np.split(items, boundaries), np.split(list_ids, boundaries))


def _top_partners_in_tile(
    left: _Side, right: _Side, weights: np.ndarray, count: int, min_support: int
) -> pa.Table:
    """Find the most similar partners in ``right`` for each item in ``left``."""
    unique_weights, weight_indices = np.unique(weights, return_inverse=True)
    partner_bits = len(right.items).bit_length()
    weight_bits = len(unique_weights).bit_length()
    results = []
    for items, list_ids in _split_into_strips(left, right):
        # Bit-pack item, partner and weight into one integer so a plain sort groups equal pairs.
        base_codes = (items << (partner_bits + weight_bits)) | weight_indices[list_ids]
        codes = base_codes.repeat(right.lengths[list_ids]) | (
            right.members_of(list_ids) << weight_bits
        )
        codes.sort()
        pairs = codes >> weight_bits
        run_ends = np.append(np.flatnonzero(pairs[1:] != pairs[:-1]), len(pairs) - 1)
        support = np.diff(
            unique_weights[codes & (2**weight_bits - 1)].cumsum()[run_ends], prepend=0
        )

        frequent = np.flatnonzero(support >= min_support)
        pairs = pairs[run_ends[frequent]]
        support = support[frequent]
        items = pairs >> partner_bits
        partners = pairs & (2**partner_bits - 1)
        similarity = support / (left.baskets[items] + right.baskets[partners] - support)
        top_k = _top_k_candidate_indices(
            items, similarity, right.baskets[partners], count
        )
        results.append(
            (items[top_k], partners[top_k], support[top_k], similarity[top_k])
        )

    items, partners, support, similarity = map(np.concatenate, zip(*results))
    columns = [left.items.take(items), right.items.take(partners), support, similarity]
    return pa.table(columns, ["a", "b", "shared", "similarity"])


def _top_k_candidate_indices(
    groups: np.ndarray, values: np.ndarray, kinds: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of values that could rank in the top ``count`` of their group.

    ``groups`` must be sorted. Position breaks ties only within a run of equal ``kinds``, so the
    first tied entries of every run are kept.
    """
    mask = np.ones(len(values), bool)
    bounds = np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
    for group in np.flatnonzero(np.diff(bounds) > count):
        start, stop = bounds[group : group + 2]
        group_values = values[start:stop]
        cutoff = np.partition(group_values, -count)[-count]
        mask[start:stop] = group_values >= cutoff
        tied = start + np.flatnonzero(group_values == cutoff)
        remaining = count - np.count_nonzero(group_values > cutoff)
        mask[tied[remaining:]] = kinds[tied[remaining:]] != kinds[tied[:-remaining]]
    return np.flatnonzero(mask)
