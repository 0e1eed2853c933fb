"""Order-dependent operators that avoid running a window over all rows of a key.

A window partitioned by listener sends all plays of a very active account to one task. These
operators instead split each key into balanced range partitions or time buckets. Windows that span
a whole key then process only one summary row per partition or bucket.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from spinledger.functions.basics import any_of, to_struct
from spinledger.functions.instants import to_micros, micros_between, time_bucket
from spinledger.sources.scratch import checkpoint

Frame = tuple[int, int]
UP_TO_CURRENT_ROW: Frame = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_ROWS: Frame = (Window.unboundedPreceding, -1)
FOLLOWING_ROWS: Frame = (1, Window.unboundedFollowing)


class RunningAggregate(NamedTuple):
    """An aggregate over a window frame, with a function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    frame: Frame


def running_sum(value: Column, frame: Frame = UP_TO_CURRENT_ROW) -> RunningAggregate:
    """Define a running sum over ``frame``, which is 0 if the frame is empty."""
    return RunningAggregate(
        F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), value, frame
    )


def running_max(value: Column, frame: Frame = UP_TO_CURRENT_ROW) -> RunningAggregate:
    """Define a running maximum over ``frame``, ignoring nulls."""
    return RunningAggregate(F.max, greatest, value, frame)


def running_min(value: Column, frame: Frame = UP_TO_CURRENT_ROW) -> RunningAggregate:
    """Define a running minimum over ``frame``, ignoring nulls."""
    return RunningAggregate(F.min, least, value, frame)


def _window(keys: Sequence[str], order: Sequence[str], frame: Frame) -> WindowSpec:
    if frame == FOLLOWING_ROWS:
        # Spark recomputes an unbounded following frame for every row. Reversing the sort order
        # lets it aggregate incrementally.
        return (
            Window.partitionBy(*keys)
            .orderBy(*map(desc, order))
            .rowsBetween(*PRECEDING_ROWS)
        )
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(*frame)


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort by ``order``, adding partition ID ``_range`` and row ID ``_number``.

    Both IDs increase with ``order``. Partition boundaries are sampled, so the result is
    checkpointed to keep them stable downstream.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {"_range": spark_partition_id(), "_number": monotonically_increasing_id()}
    return checkpoint(sorted_df.withColumns(id_cols))


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per non-null key, regardless of how rows are distributed in ``order``.

    Each result merges a partition-local window aggregate with the carry-over from other partitions.
    """
    partition_keys = [*keys, "_range"]
    partitioned = _range_partition(df, [*keys, *order])

    carry_cols, result_cols = {}, []
    for name, (aggregate, merge, value, frame) in aggregates.items():
        carry_window = _window(
            keys,
            ["_range"],
            FOLLOWING_ROWS if frame == FOLLOWING_ROWS else PRECEDING_ROWS,
        )
        carry_cols[f"_carried_{name}"] = aggregate(col(name)).over(carry_window)
        local_result = aggregate(value).over(_window(partition_keys, order, frame))
        result_cols.append(merge(col(f"_carried_{name}"), local_result).alias(name))

    partial_aggs = [
        spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()
    ]
    carries = (
        partitioned.groupBy(*partition_keys)
        .agg(*partial_aggs)
        .withColumns(carry_cols)
        .drop(*aggregates)
    )
    # Only keys that span a partition boundary have a carry-over, so the broadcast holds at most
    # two rows per partition.
    boundary_carries = carries.filter(any_of(map(isnotnull, carry_cols)))
    return partitioned.join(broadcast(boundary_carries), partition_keys, "left").select(
        *df.columns, *result_cols
    )


def with_global_rank(
    df: DataFrame, order: Sequence[Column | str], **running_sums: str
) -> DataFrame:
    """Add a 1-based global ``rank`` and running sums of integer columns in the same order.

    Partitions are numbered in parallel, and only per-partition totals are collected to the driver.
    """
    partitioned = _range_partition(df, order)
    sum_aggs = [F.sum(column).alias(name) for name, column in running_sums.items()]
    row_aggs = F.min("_number").alias("_first"), count("*").alias("_rows")
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(*row_aggs, *sum_aggs).collect()
    )

    def lookup_by_partition(values: Iterable[int]) -> Column:
        by_partition = dict(zip((row["_range"] for row in partition_stats), values))
        literals = [
            f"{by_partition.get(i, 0)}L"
            for i in range(max(by_partition, default=0) + 1)
        ]
        return expr(f"array({', '.join(literals)})[_range]")

    def get_partition_offset(name: str) -> Column:
        return lookup_by_partition(
            accumulate((row[name] for row in partition_stats), initial=0)
        )

    local_rank = (
        col("_number")
        - lookup_by_partition(row["_first"] for row in partition_stats)
        + 1
    )
    window = _window(["_range"], ["_number"], UP_TO_CURRENT_ROW)
    result_cols = {"rank": get_partition_offset("_rows") + local_rank} | {
        name: get_partition_offset(name) + F.sum(column).over(window)
        for name, column in running_sums.items()
    }
    return partitioned.withColumns(result_cols).drop("_range", "_number")


def with_next_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add a ``following`` struct: the ``order`` columns of the key's next row within ``max_gap``.

    ``order`` must start with a timestamp and be unique within a key. Range partitioning stays
    balanced even for skewed keys or timestamps, and each partition's first row is carried over to
    the previous partition.
    """
    with_next = with_running(
        df, keys, order, following=running_min(to_struct(order), FOLLOWING_ROWS)
    )
    is_within_gap = micros_between(order[0], f"following.{order[0]}") <= to_micros(
        max_gap
    )
    return with_next.withColumn("following", when(is_within_gap, col("following")))


def assign_session_slots(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
    *agg_exprs: Column,
) -> DataFrame:
    """Bucket intervals into time slots and assign a session number to each slot.

    A session ends after inactivity longer than ``gap``. Slots are one gap wide, so a slot cannot
    span two sessions and individual rows need no sorting. Returns the keys, ``slot``,
    ``slot_start``, ``slot_end``, the ``agg_exprs`` and ``session_no``.
    """
    slots = df.groupBy(*keys, time_bucket(start_col, gap).alias("slot")).agg(
        F.min(start_col).alias("slot_start"),
        F.max(end_col).alias("slot_end"),
        *agg_exprs,
    )
    idle_micros = micros_between(
        F.max("slot_end").over(_window(keys, ["slot"], PRECEDING_ROWS)), "slot_start"
    )
    flagged = slots.withColumn(
        "_opens", when(idle_micros <= to_micros(gap), 0).otherwise(1)
    )
    session_no = (
        F.sum("_opens").over(_window(keys, ["slot"], UP_TO_CURRENT_ROW)).cast("int")
    )
    return flagged.withColumn("session_no", session_no).drop("_opens")
