"""Set similarity search using MinHash LSH, with exact verification of candidate pairs."""

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    xxhash64,
    zeroifnull,
)

from spinledger.operators.joins import skew_join
from spinledger.operators.ordered import PRECEDING_ROWS
from spinledger.sources.scratch import checkpoint

# Sets with similarity 0.5 share at least one of 32 bands of 3 hashes with probability 98.6%.
NUM_BANDS = 32
ROWS_PER_BAND = 3

# The digest is a b-bit MinHash: the low bits of the first 64 hashes, one word per bit position.
DIGEST_HASHES = 64
DIGEST_BITS = 3

# A bucket with more sets than this is split further before their digests are compared.
CROWDED = 128


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1, num_bands: int = NUM_BANDS
) -> DataFrame:
    """Find owner pairs ``a`` < ``b`` whose sets have a Jaccard ``similarity`` >= ``threshold``.

    ``members`` has ``owner`` and ``element``. There are no false positives and ``shared`` counts
    are exact, but a few pairs near the threshold may be missed. Thresholds below 0.5 need a higher
    ``num_bands``. Identical sets are deduplicated before the search, and no set is collected into
    a single row.
    """
    # Range partitioning splits huge sets but keeps a small set in one task, where partial
    # aggregation reduces its hashes to one row.
    members = checkpoint(members.distinct().repartitionByRange("owner", "element"))
    signatures = checkpoint(
        _compute_signatures(members, num_bands).filter(col("size") >= min_size)
    )
    deduped = signatures.groupBy("content", "size", "bands", "digest").agg(
        F.min("owner").alias("owner")
    )

    candidates = checkpoint(
        _find_candidate_pairs(checkpoint(deduped), members, threshold)
    )
    matches = _compute_exact_similarity(candidates, members).filter(
        col("similarity") >= threshold
    )
    duplicates = signatures.groupBy("content", "size").count().filter("count > 1")
    identical = duplicates.select("content", "content", "size", lit(1.0)).toDF(
        *matches.columns
    )

    def select_owners(side: str) -> DataFrame:
        return signatures.select(
            col("content").alias(f"content_{side}"), col("owner").alias(side)
        )

    with_owner_a = skew_join(
        select_owners("a"), matches.union(identical), ["content_a"], how="inner"
    )
    return (
        skew_join(
            checkpoint(with_owner_a), select_owners("b"), ["content_b"], how="inner"
        )
        .filter("content_a != content_b OR a < b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "shared", "similarity")
    )


def _compute_signatures(members: DataFrame, num_bands: int) -> DataFrame:
    """Compute each owner's set ``size``, 128-bit ``content`` hash, LSH ``bands`` and ``digest``."""
    seeds = range(max(num_bands * ROWS_PER_BAND, DIGEST_HASHES))
    minhashes_sql = ", ".join(f"min(xxhash64(hash, {seed}))" for seed in seeds)
    band_sql = f"xxhash64(slice(lowest, n * {ROWS_PER_BAND} + 1, {ROWS_PER_BAND}))"
    append_bit_sql = "(word, hash) -> shiftleft(word, 1) | getbit(hash, n)"
    word_sql = f"reduce(slice(lowest, 1, {DIGEST_HASHES}), 0L, {append_bit_sql})"
    return (
        members.withColumn("hash", xxhash64("element"))
        .groupBy("owner")
        .agg(
            count("*").alias("size"),
            struct(bit_xor("hash"), bit_xor(xxhash64("hash", "element"))).alias(
                "content"
            ),
            expr(f"array({minhashes_sql})").alias("lowest"),
        )
        .withColumn(
            "bands", expr(f"transform(sequence(0, {num_bands - 1}), n -> {band_sql})")
        )
        .withColumn(
            "digest",
            expr(f"transform(sequence(0, {DIGEST_BITS - 1}), n -> {word_sql})"),
        )
        .drop("lowest")
    )


def _may_match(threshold: float) -> Column:
    """Check whether two sets could reach the threshold, based on their sizes and digests.

    The digest cutoff is three standard deviations below the expected number of matching hashes,
    which rejects about one in a thousand pairs at the threshold.
    """
    match_prob = threshold + (1 - threshold) / 2**DIGEST_BITS
    min_matches = DIGEST_HASHES * match_prob - 3 * sqrt(
        DIGEST_HASHES * match_prob * (1 - match_prob)
    )
    mismatch_sql = " | ".join(
        f"(digest_a[{n}] ^ digest_b[{n}])" for n in range(DIGEST_BITS)
    )
    size_filter = least("size_a", "size_b") / greatest("size_a", "size_b") >= threshold
    return size_filter & (expr(f"bit_count(~({mismatch_sql}))") >= int(min_matches))


def _find_candidate_pairs(
    signatures: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Find pairs of sets that share an LSH bucket and pass the size and digest filters.

    Bands derived from frequent elements produce oversized buckets of unrelated sets. Prefix
    filtering splits those buckets by rare elements without losing any pair that meets the threshold.
    """
    set_cols = ["owner", "content", "size", "digest"]
    entries = signatures.select(*set_cols, explode("bands").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    entries = checkpoint(skew_join(entries, bucket_sizes, ["bucket"], how="inner"))

    buckets = entries.filter(col("count") <= CROWDED).select("bucket", *set_cols)
    oversized = entries.filter(col("count") > CROWDED)
    if not oversized.isEmpty():
        prefixes = _select_prefix_elements(
            members, oversized.select("owner", "size").distinct(), threshold
        )
        sub_buckets = prefixes.join(oversized, "owner").select(
            xxhash64("bucket", "element"), *set_cols
        )
        buckets = buckets.union(sub_buckets)

    a, b = (
        buckets.toDF("bucket", *[f"{name}_{side}" for name in set_cols])
        for side in "ab"
    )
    pairs = a.join(b, "bucket").filter(
        (col("owner_a") < col("owner_b")) & _may_match(threshold)
    )
    return pairs.drop("bucket", "digest_a", "digest_b").distinct()


def _select_prefix_elements(
    members: DataFrame, owners: DataFrame, threshold: float
) -> DataFrame:
    """Select enough of each owner's rarest elements that two similar sets must share one.

    This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Elements are selected in whole
    frequency classes, so only a set's few classes are sorted rather than all its elements.
    """
    freq_classes = members.groupBy("element").agg(
        floor(4 * log2(count("*"))).alias("class")
    )
    owner_elements = checkpoint(skew_join(members, owners, ["owner"], how="inner"))
    classified = skew_join(owner_elements, freq_classes, ["element"])
    num_rarer = F.sum("count").over(
        Window.partitionBy("owner").orderBy("class").rowsBetween(*PRECEDING_ROWS)
    )
    cutoffs = (
        classified.groupBy("owner", "size", "class")
        .count()
        .withColumn("left", col("size") - zeroifnull(num_rarer))
        .filter(col("left") / col("size") >= threshold)
        .groupBy("owner")
        .agg(F.max("class").alias("last_class"))
    )
    with_cutoff = skew_join(classified, cutoffs, ["owner"])
    return with_cutoff.filter(col("class") <= col("last_class")).select(
        "owner", "element"
    )


def _compute_exact_similarity(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the exact intersection size and Jaccard similarity of each candidate pair."""
    a, b = (members.withColumnRenamed("owner", f"owner_{side}") for side in "ab")
    overlaps = (
        candidates.join(a, "owner_a")
        .join(b, ["owner_b", "element"])
        .groupBy(
            "content_a", "content_b", (col("size_a") + col("size_b")).alias("sizes")
        )
        .agg(count("*").alias("shared"))
    )
    similarity = col("shared") / (col("sizes") - col("shared"))
    return overlaps.select(
        "content_a", "content_b", "shared", similarity.alias("similarity")
    )
