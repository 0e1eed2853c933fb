"""Per-item counts for stored tables, used to audit deletions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Store name -> (table name, item key expression, expression summed per item).
STORES = {
    "history": ("history", "play_day", "1"),
    "landing": ("landed_files", "concat_ws('/', year, month, day)", "1"),
    "listener_top_tracks": ("listener_summaries", "user_id", "1"),
    "track_counts": ("track_counts", "track_id", "times_played"),
    "summary": ("summary", "track_id", "times_played"),
    "weekly_chart": (
        "weekly_chart",
        "concat_ws('/', week_start, track_id)",
        "times_played",
    ),
}


def count_store_contents(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Compute the total ``amount`` per ``store`` and ``item``, loading tables with ``read_table``."""
    store_dfs = [
        read_table(table).selectExpr(
            f"'{store}' AS store", f"string({item_expr}) AS item", f"{amount_expr} AS n"
        )
        for store, (table, item_expr, amount_expr) in STORES.items()
    ]
    return (
        reduce(DataFrame.union, store_dfs)
        .groupBy("store", "item")
        .agg(F.sum("n").alias("amount"))
    )


def compare_store_contents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two ``count_store_contents`` results, filling missing amounts with 0."""
    before_counts = before.withColumnRenamed("amount", "amount_before")
    after_counts = after.withColumnRenamed("amount", "amount_after")
    return before_counts.join(after_counts, ["store", "item"], "full").fillna(0)
