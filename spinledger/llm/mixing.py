"""Mix data sources to target weights by thresholding a hash of the document id.

Each source's target is split into full epochs and a remainder. The remainder is filled with the
documents whose hash is below a threshold, so sampling is a filter that never sorts or shuffles
documents. The threshold is found from a histogram of tokens per hash bucket, refining only the
boundary bucket. All budgets use the same hash, so a smaller mix is a subset of a larger one.

Inputs have ``doc_id``, ``source`` and ``size``. A null source is treated as its own source, and a
null or negative size as 0. Duplicate rows are all counted and are sampled together. Only built-in
Spark functions are used.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from spinledger.llm.frames import checkpoint_and_clean_shuffle
from spinledger.operators.ordered import with_global_rank

HASH_BITS = 60
BITS_PER_LEVEL = 10

_PLAN_COLUMNS = ["source", "budget", "source_size", "target", "epochs"]


def source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Return the total size of each ``source`` as ``source_size``."""
    return checkpoint_and_clean_shuffle(
        _with_hash(doc_sizes, 0)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"))
    )


def with_cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weight`` round-robin from ``weights`` to sources in code point order, nulls last."""
    ranked = with_global_rank(sources, [col("source").asc_nulls_last()])
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit(list(map(float, weights)))[weight_index]
    ).drop("rank")


def source_targets(
    sources: DataFrame, budgets: Sequence[float] = (1.0,), max_epochs: int = 3
) -> DataFrame:
    """Compute each source's ``target`` per ``budget`` from its ``source_size`` and ``weight``.

    A budget is a multiple of the total size of all sources and is allocated by weight. Each target
    is capped at ``max_epochs`` times the source's size. The excess is redistributed to the other
    sources, or left unused if all are capped. A null or negative weight is treated as 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_epochs
    total_size = sources.agg(zeroifnull(F.sum("source_size"))).first()[0]

    def solve_tokens_per_weight(tokens: float) -> float:
        rate = 0.0
        while True:
            is_capped = cap <= weight * rate
            sums = zeroifnull(F.sum(when(is_capped, cap))), F.sum(
                when(~is_capped, weight)
            )
            capped_tokens, uncapped_weight = sources.agg(*sums).first()
            if (
                not uncapped_weight
                or (tokens - capped_tokens) / uncapped_weight <= rate
            ):
                return rate
            rate = (tokens - capped_tokens) / uncapped_weight

    allocations = [
        struct(
            lit(float(budget)).alias("budget"),
            least(weight * solve_tokens_per_weight(budget * total_size), cap).alias(
                "target"
            ),
        )
        for budget in sorted(set(budgets))
    ]
    return sources.select("source", "source_size", inline(array(*allocations)))


def hash_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Build a sampling plan: ``targets`` with full ``epochs``, a hash ``threshold`` and ``seed``.

    Documents are never split, so each source's sampled size is within half a document of its target.
    """
    target_tokens = F.round("target").cast("long")
    remainder = zeroifnull(try_mod(target_tokens, "source_size"))
    epochs = zeroifnull(try_divide(target_tokens - remainder, "source_size")).cast(
        "long"
    )
    initial_state = {
        "epochs": epochs,
        "missing": remainder,
        "prefix": lit(0).cast("long"),
    }
    is_resolved = col("threshold").isNotNull()

    hashed = _with_hash(doc_sizes, seed).filter("size > 0")
    levels = [
        checkpoint_and_clean_shuffle(
            targets.withColumns(
                initial_state | {"threshold": when(remainder == 0, remainder)}
            )
        )
    ]
    for remaining_bits in range(HASH_BITS, 0, -BITS_PER_LEVEL):
        if (unresolved := levels[-1].filter(~is_resolved)).isEmpty():
            break
        levels.append(
            checkpoint_and_clean_shuffle(
                _refine_threshold_search(hashed, unresolved, remaining_bits)
            )
        )
    resolved = [
        level.filter(is_resolved).select(*_PLAN_COLUMNS, "threshold")
        for level in levels
    ]
    return reduce(DataFrame.union, resolved).withColumn("seed", lit(seed))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row as a ``doc`` struct, once per budget, with its source's plan and ``copies``."""
    rows = docs.filter(isnotnull("doc_id")).select(
        "doc_id", "source", struct("*").alias("doc")
    )
    in_remainder = _hash_doc_id(col("seed")) < col("threshold")
    return _join_plan(rows, plan).withColumn(
        "copies", col("epochs") + in_remainder.cast("long")
    )


def sample_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Sample and repeat ``docs`` according to a single-budget plan, numbering copies in ``epoch``."""
    sampled = with_copies(docs, plan).filter("copies > 0")
    repeated = sampled.select("doc", explode(sequence(lit(1), "copies")).alias("epoch"))
    doc_with_epoch = col("doc").withField("epoch", col("epoch"))
    return repeated.select(doc_with_epoch.alias("doc")).select("doc.*")


def _join_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join a materialized sampling plan on ``source`` using null-safe equality.

    Spark knows the plan's size, so it can either broadcast it or split skewed partitions.
    """
    renamed = df.withColumnRenamed("source", "own_source")
    return renamed.join(plan, col("own_source").eqNullSafe(col("source"))).drop(
        "own_source"
    )


def _hash_doc_id(seed: Column) -> Column:
    return shiftrightunsigned(
        xxhash64(seed, col("doc_id").cast("long")), 64 - HASH_BITS
    )


def _with_hash(doc_sizes: DataFrame, seed: int) -> DataFrame:
    return doc_sizes.filter(isnotnull("doc_id")).select(
        "source",
        greatest(col("size").cast("long"), lit(0)).alias("size"),
        _hash_doc_id(lit(seed)).alias("hash"),
    )


def _refine_threshold_search(
    hashed: DataFrame, unresolved: DataFrame, remaining_bits: int
) -> DataFrame:
    """Narrow each hash ``prefix`` to the sub-bucket where cumulative tokens cross the target.

    ``missing`` is the number of tokens still needed from that bucket. Once the bucket contains a
    single hash, ``threshold`` includes or excludes that hash, whichever is closer to the target.
    """
    histogram = (
        _join_plan(hashed, unresolved)
        .filter(shiftright("hash", remaining_bits) == col("prefix"))
        .withColumn("prefix", shiftright("hash", remaining_bits - BITS_PER_LEVEL))
        .groupBy(*_PLAN_COLUMNS, "missing", "prefix")
        .agg(
            F.sum("size").alias("tokens"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
    )
    missing = col("missing")
    tokens = col("tokens")
    low = col("low")
    preceding_tokens = (
        F.sum(tokens).over(Window.partitionBy("source", "budget").orderBy("prefix"))
        - tokens
    )
    threshold = when(low == col("high"), low + (2 * missing >= tokens).cast("long"))
    return (
        histogram.withColumn("missing", missing - preceding_tokens)
        .filter(missing.between(0, tokens - 1))
        .select(*_PLAN_COLUMNS, "missing", "prefix", threshold.alias("threshold"))
    )
