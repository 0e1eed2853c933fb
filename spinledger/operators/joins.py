"""Joins that handle skew, where one track, listener or group of duplicates dominates an input."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from spinledger.operators.ordered import running_max, with_running
from spinledger.session import get_shuffle_partitions

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_SALT = 20_000

# Fraction of rows sampled to detect hot keys. The join itself always uses every row.
SKEW_SAMPLE_FRACTION = 0.001


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each of an input's hottest ``keys``, indexed by key hash."""

    keys: Sequence[str]
    kinds: Sequence[str]
    spread_by: Sequence[Column | str]
    salts_by_hash: Mapping[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], *salt_cols: Column | str
    ) -> "HotKeys":
        """Detect hot keys with a single scan of a materialised input's key columns.

        ``salt_cols`` are hashed to assign each row its salt. The shuffle partition count caps both
        the number of hot keys, since no more keys can each exceed an average partition, and the
        number of salts per key, since no key needs more.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        sampled = df.select(*keys).sample(SKEW_SAMPLE_FRACTION, seed=0)
        num_salts = ceil(count("*") / (ROWS_PER_SALT * SKEW_SAMPLE_FRACTION)).alias(
            "salts"
        )
        hot = sampled.groupBy(xxhash64(*keys)).agg(num_salts).filter("salts > 1")
        salts_by_hash = {
            key: min(n, num_partitions)
            for key, n in hot.orderBy(desc("salts")).take(num_partitions)
        }
        return cls(
            keys, [dtype for _, dtype in sampled.dtypes], salt_cols, salts_by_hash
        )

    def salts(self) -> Column:
        """Return the number of salt buckets for a row's key, rounded up to a power of two."""
        # Equal numbers of different types hash differently, so cast both sides to the same types.
        cast_keys = ", ".join(
            f"try_cast({key} AS {dtype})" for key, dtype in zip(self.keys, self.kinds)
        )
        hashes_by_exponent = defaultdict(list)
        for key_hash, num_salts in self.salts_by_hash.items():
            hashes_by_exponent[(num_salts - 1).bit_length()].append(f"{key_hash}L")
        # Spark evaluates long IN lists as hash set lookups, so their length does not matter.
        cases = [
            f"WHEN xxhash64({cast_keys}) IN ({', '.join(hashes)}) THEN {2**exponent}"
            for exponent, hashes in hashes_by_exponent.items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")

    def salt(self) -> Column:
        """Return a row's salt, which is 0 unless its key is hot."""
        return pmod(F.hash(*self.spread_by), self.salts())


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks, but not when the join directly
    follows or feeds an aggregation. An extra join column forces a dedicated shuffle on both sides,
    so the optimisation can always apply. Known ``hot`` keys are salted up front, and only their
    ``lookup`` rows are replicated. Spark's size check decides whether to broadcast ``lookup``.
    """
    if hot and hot.salts_by_hash:
        salt = hot.salt()
        lookup_salt = explode(sequence(lit(0), hot.salts() - 1))
    else:
        # Always 0, but written so that the optimiser cannot constant-fold it.
        salt = lookup_salt = least(F.hash(keys[0]).bitwiseAND(1), lit(0))
    salted = df.withColumn("_salt", salt)
    return salted.join(
        lookup.withColumn("_salt", lookup_salt), [*keys, "_salt"], how
    ).drop("_salt")


def find_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``df`` that also occur in the much larger ``existing`` table.

    If ``df`` is small, Spark uses it to filter the scan of ``existing`` and shuffles only the
    matches. Otherwise ``existing`` is deduplicated map-side before the shuffle.
    """
    return (
        existing.select(*keys)
        .distinct()
        .join(df.select(*keys), list(keys), "left_semi")
    )


def filter_new_rows(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. ``df`` must be unique by ``keys``."""
    return df.join(find_existing_keys(df, existing, keys), list(keys), "left_anti")


def as_of_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add a ``version`` struct with the key's latest version at or before each row's ``time_col``.

    Both inputs are unioned into one timeline, so the cost per key is the sum of its rows and
    versions rather than their product. ``versions`` must be unique by key and time.
    """
    value_cols = [name for name in versions.columns if name not in (*keys, time_col)]
    changes = versions.select(
        *keys, time_col, struct(time_col, *value_cols).alias("_version")
    )
    # Versions have a null tie-breaker, so they sort before rows with the same timestamp. The rows'
    # tie-breaker lets range partitioning split a skewed timestamp.
    probes = df.withColumn("_tie", xxhash64(*df.columns))
    timeline = probes.unionByName(changes, allowMissingColumns=True)
    filled = with_running(
        timeline, keys, [time_col, "_tie"], version=running_max(col("_version"))
    )
    return filled.filter(isnotnull("_tie")).select(*df.columns, "version")
