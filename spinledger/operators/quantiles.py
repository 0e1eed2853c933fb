"""Exact order statistics of groups that are too large to sort in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, when

from spinledger.operators.joins import skew_join
from spinledger.operators.ordered import UP_TO_CURRENT_ROW
from spinledger.operators.shaping import stack_columns
from spinledger.sources.scratch import checkpoint

# Buckets are log-scaled, each with a relative width of about 0.1%.
BUCKETS_PER_LOG_UNIT = 1024


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: str, **places: Callable[[Column], Column]
) -> DataFrame:
    """Return each key's values at the given 1-based ranks in ascending order.

    Each entry of ``places`` names an output column and maps the key's value count to a rank. The
    first pass builds a histogram to locate the bucket containing each rank. The second pass keeps
    only those buckets, so only their distinct values are sorted. Values must be finite or null,
    and keys with only nulls are omitted.
    """
    magnitude = floor(log1p(F.abs(col(value).cast("double"))) * BUCKETS_PER_LOG_UNIT)
    bucketed = df.filter(col(value).isNotNull()).select(
        *keys, value, (signum(value).cast("long") * magnitude).alias("_bucket")
    )

    histogram_window = Window.partitionBy(*keys).orderBy("_bucket")
    unbounded_window = histogram_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(count("*").alias("_size"))
        .withColumn(
            "_below",
            F.sum("_size").over(histogram_window.rowsBetween(*UP_TO_CURRENT_ROW))
            - col("_size"),
        )
        .withColumn("_total", F.sum("_size").over(unbounded_window))
    )
    ranks_in_bucket = stack_columns(
        "_name",
        places,
        lambda name: {"_place": places[name](col("_total")) - col("_below")},
    )
    target_buckets = histogram.select(
        *keys, "_bucket", "_size", ranks_in_bucket
    ).filter(col("_place").between(1, col("_size")))

    value_window = (
        Window.partitionBy(*keys, "_name")
        .orderBy(value)
        .rowsBetween(*UP_TO_CURRENT_ROW)
    )
    candidates = (
        skew_join(bucketed, checkpoint(target_buckets), [*keys, "_bucket"], how="inner")
        .groupBy(*keys, "_name", "_place", value)
        .agg(count("*").alias("_copies"))
        .withColumn("_reached", F.sum("_copies").over(value_window))
        .filter(col("_reached") >= col("_place"))
    )
    return candidates.groupBy(*keys).agg(
        *[F.min(when(col("_name") == name, col(value))).alias(name) for name in places]
    )
