"""Lossless reading and writing of CSV files with a header row."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from spinledger.sources.storage import Place, partitioned_writer

_DIALECT = {
    "header": True,
    "escape": '"',
    # This defaults to the NUL character, which the reader would then drop next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"}
_READ_OPTIONS = {
    "multiLine": True,
    "pathGlobFilter": "*.csv",
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
    # Spark reads any string equal to nullValue as null, and the default is the empty string.
    # With a sentinel that appears in no file, only unquoted empty fields are null.
    "nullValue": uuid4().hex,
}


def csv_location(path: str) -> Place:
    """Return a CSV location with headers, nulls as empty fields and empty strings quoted."""
    return Place(path, "csv", _DIALECT, reading=_READ_OPTIONS, writing=_WRITE_OPTIONS)


def write_csv(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    order: Sequence[Column | str] = (),
) -> None:
    """Write a new CSV directory partitioned by ``partition_cols``; sort each file by ``order``."""
    csv_location(path).configure(partitioned_writer(df, partition_cols, order)).save(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``.csv`` files under ``path``, failing if a header or value doesn't match ``schema``."""
    return csv_location(path).read(spark, schema)
