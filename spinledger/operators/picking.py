"""First, last and top-N row selection per key, with most of the work done before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    max_by,
    min_by,
    posexplode,
    rank,
    row_number,
    sort_array,
    struct,
)

from spinledger.functions.basics import to_struct


def first_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the first row by ``order`` for each key, along with any per-key aggregates."""
    return _select_row_per_key(min_by, df, keys, order, agg_exprs)


def last_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the last row by ``order`` for each key, along with any per-key aggregates."""
    return _select_row_per_key(max_by, df, keys, order, agg_exprs)


def _select_row_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    # A single struct ensures that all values, including nulls, come from the same row.
    row_struct = to_struct(name for name in df.columns if name not in keys)
    selected = df.groupBy(*keys).agg(
        selector(row_struct, to_struct(order)).alias("_row"), *agg_exprs
    )
    return selected.select(*keys, "_row.*", *selected.columns[len(keys) + 1 :])


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based rank in ``rank_col``.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits only
    its local top rows per key, so no single task receives all rows of a hot key.
    """
    rank_expr = rank() if keep_ties else row_number()
    ranked = df.withColumn(
        rank_col, rank_expr.over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def top_n_overall(df: DataFrame, count_col: str, tie_breaker: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the highest ``count_col``, prepending a 1-based ``rank``."""
    top_rows = df.orderBy(desc(count_col), tie_breaker).limit(n)
    entry = struct(-col(count_col), tie_breaker, to_struct(df.columns).alias("row"))
    sorted_rows = top_rows.agg(sort_array(collect_list(entry))["row"].alias("leaders"))
    return sorted_rows.select(posexplode("leaders")).selectExpr(
        "pos + 1 AS rank", "col.*"
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the ``value_col`` with the highest ``count_col``, taking the smallest on ties."""
    return min_by(value_col, struct(-col(count_col), value_col))
