"""Exact document length histogram and truncation statistics for any context limit.

The corpus is tokenized once and aggregated to one row per distinct length. The result is small:
L distinct lengths require at least L * (L - 1) / 2 tokens. Totals, quantiles and truncation losses
are derived from the histogram's suffix sums without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from spinledger.llm.frames import checkpoint_and_clean_shuffle

# Suffix sums are computed in parallel within buckets of 2**bits lengths, then across buckets.
_LENGTH_BUCKET_BITS = 8


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Return one row per distinct ``length``, with statistics for truncating at that length.

    ``n_docs`` counts documents of this length. ``docs_longer`` counts longer documents, and
    ``tokens_longer`` is their total token count. ``quantile`` is the fraction of documents that
    fit. Truncating every document at this length keeps ``truncated_tokens`` and drops
    ``lost_tokens``. ``total_docs`` and ``total_tokens`` are corpus totals.

    Every row of ``docs`` is counted, including duplicates and regardless of id. A null length is
    treated as 0.
    """
    lengths = docs.select(zeroifnull(length).cast("long").alias("length"))
    counts = checkpoint_and_clean_shuffle(
        lengths.groupBy("length").agg(count("*").alias("n_docs"))
    )
    counts = counts.withColumn("stretch", shiftright("length", _LENGTH_BUCKET_BITS))
    metrics = {"docs": col("n_docs"), "tokens": col("n_docs") * col("length")}

    def exclusive_suffix_sum(
        metric: Column | str, order_col: str, *partition_cols: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        return zeroifnull(
            F.sum(metric).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    sum_exprs = [
        zeroifnull(F.sum(metric)).alias(name) for name, metric in metrics.items()
    ]
    total_docs, total_tokens = (
        lit(total).cast("long") for total in counts.agg(*sum_exprs).first()
    )
    bucket_totals = counts.groupBy("stretch").agg(*sum_exprs)
    bucket_offsets = bucket_totals.select(
        "stretch",
        *[exclusive_suffix_sum(name, "stretch").alias(name) for name in metrics],
    )
    suffix_sums = {
        f"{name}_longer": col(name) + exclusive_suffix_sum(metric, "length", "stretch")
        for name, metric in metrics.items()
    }
    lost_tokens = col("tokens_longer") - col("length") * col("docs_longer")
    return (
        counts.join(bucket_offsets, "stretch")
        .withColumns(suffix_sums)
        .select(
            "length",
            "n_docs",
            *suffix_sums,
            try_divide(total_docs - col("docs_longer"), total_docs).alias("quantile"),
            (total_tokens - lost_tokens).alias("truncated_tokens"),
            lost_tokens.alias("lost_tokens"),
            total_docs.alias("total_docs"),
            total_tokens.alias("total_tokens"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``length`` covering at least that fraction of docs."""
    decimal_probabilities = array(
        *[lit(Decimal(str(p))).cast("decimal(16, 15)") for p in probabilities]
    )
    cumulative_docs = col("total_docs") - col("docs_longer")
    return (
        histogram.withColumn("share", explode(decimal_probabilities))
        .filter(cumulative_docs >= col("share") * col("total_docs"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("length").alias("length"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_longer``, ``truncated_tokens`` and ``lost_tokens`` for each context ``limit``.

    A limit missing from the histogram uses the suffix sums of the largest length below it.
    """
    limit = col("limit")

    def total_above_limit(metric_name: str) -> Column:
        suffix_sum = when(col("length") <= limit, col(f"{metric_name}_longer"))
        return F.min(coalesce(suffix_sum, f"total_{metric_name}"))

    lost_tokens = total_above_limit("tokens") - limit * total_above_limit("docs")
    return (
        histogram.withColumn("limit", explode(lit(list(limits)).cast("array<long>")))
        .groupBy("limit")
        .agg(
            total_above_limit("docs").alias("docs_longer"),
            (F.max("total_tokens") - lost_tokens).alias("truncated_tokens"),
            lost_tokens.alias("lost_tokens"),
        )
    )
