"""Validation of audio features, which can be missing, non-finite or out of range."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spinledger.schemas import FEATURE_COLUMNS, UNIT_INTERVAL_FEATURES

# Inclusive (min, max) bounds. Numeric columns not listed here only have to be positive.
RANGES = {
    **dict.fromkeys(UNIT_INTERVAL_FEATURES, (0, 1)),
    "key": (-1, 11),
    "loudness": (-60, 0),
    "mode": (0, 1),
    "time_signature": (3, 7),
}


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return expr(f"if(abs(double({name})) < double('inf'), double({name}), NULL)")


def in_range(name: str) -> Column:
    """Check whether a numeric history column is within its valid range; null for null input."""
    if name in RANGES:
        min_value, max_value = RANGES[name]
        return expr(f"{name} >= {min_value} AND {name} <= {max_value}")
    return expr(f"{name} > 0 AND {name} < double('inf')")


def has_measures() -> Column:
    """Check whether at least one of a row's twelve audio features is non-null."""
    return expr(" OR ".join(f"{name} IS NOT NULL" for name in FEATURE_COLUMNS))
