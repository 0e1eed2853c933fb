"""A blocked Bloom filter using only built-in functions, to prefilter rows before a shuffle join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Maximum number of 64-bit cells in the filter, regardless of key count. The false positive rate
# stays low up to about ten million keys and rises gradually beyond that.
FILTER_CELLS = 1 << 20
_BITS_PER_KEY = 3


def bloom_filter_rows(
    probe_df: DataFrame, build_df: DataFrame, key_hash: str
) -> DataFrame:
    """Return the ``probe_df`` rows whose key is in ``build_df``, plus some false positives.

    ``key_hash`` is a SQL expression that evaluates to a 64-bit hash of the key.
    """
    cell = expr(f"{key_hash} & {FILTER_CELLS - 1}").alias("cell")
    bit_positions = [
        f"int(shiftright({key_hash}, {58 - 6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    ]
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    filter_df = build_df.groupBy(cell).agg(bit_or(mask).alias("set_bits"))
    joined = probe_df.withColumn("cell", cell).join(broadcast(filter_df), "cell")
    return joined.filter(col("set_bits").bitwiseAND(mask) == mask).select(
        *probe_df.columns
    )
