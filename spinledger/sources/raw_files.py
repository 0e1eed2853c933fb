"""Read raw poller output files into the input table schemas.

Files are stored in ``<folder>/<user_id>/``, at any depth below the root. A file name may be
prefixed with an ID and a timestamp in epoch microseconds, as in ``17@1730505600000000@poll.json``.
Otherwise the modification time is used, and the ID is a deterministic hash of the path and that
time. Files outside a listener's directory are skipped, except for feature responses.

Directories that Arrow can access are listed and read on the executors, which scales to any number
of files. Directory globs and Hadoop-only file systems fall back to Spark's reader, which holds the
full listing in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    url_decode,
    when,
    xxhash64,
)

from spinledger import schemas
from spinledger.sources.file_trees import can_read_tree, read_tree
from spinledger.sources.files import Location, list_input_files

_ID_AND_TIME_PATTERN = r"^(-?\d+)@(-?\d+)@"


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read listener files with matching names into the ``Inputs.staged_files`` schema."""
    return _read(spark, folder, pattern).filter(isnotnull("user_id"))


def read_play_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one response per ``.json`` file into the ``Inputs.play_responses`` schema."""
    documents = read_files(spark, folder, "*.json")
    return documents.drop("file_name").toDF(*schemas.PLAY_RESPONSES.names)


def read_feature_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one response per ``.json`` file into the ``Inputs.feature_responses`` schema."""
    documents = _read(spark, folder, "*.json").withColumn(
        "user_id", lit(None).cast("long")
    )
    return documents.drop("file_name").toDF(*schemas.FEATURE_RESPONSES.names)


def _read(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    url = Location(spark, folder).url
    if can_read_tree(url, pattern):
        files = read_tree(spark, url, pattern).select(
            concat(_path(lit(url)), "path").alias("path"),
            # Spark's reader gives empty files no timestamp. Do the same so the file IDs match.
            when(length("content") > 0, timestamp_millis("changed_ms")).alias(
                "changed_at"
            ),
            "content",
        )
    else:
        files = _read_with_hadoop(spark, folder, pattern)

    file_name = substring_index("path", "/", -1)
    parsed_id, parsed_micros = (
        regexp_extract(file_name, _ID_AND_TIME_PATTERN, n).try_cast("long")
        for n in (1, 2)
    )
    return files.select(
        coalesce(parsed_id, xxhash64("path", "changed_at")).alias("file_id"),
        split_part("path", lit("/"), lit(-2)).try_cast("long").alias("user_id"),
        regexp_replace(file_name, _ID_AND_TIME_PATTERN, "").alias("file_name"),
        coalesce(timestamp_micros(parsed_micros), "changed_at").alias("written_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def _read_with_hadoop(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    changed_at = col("modificationTime").alias("changed_at")
    non_empty_files = files.select(
        _path(col("_metadata.file_path")), changed_at, "content"
    )
    # Spark returns no row for an empty file, but empty files must still be reported.
    all_paths = list_input_files(files).select(_path(col("path")))
    empty_files = all_paths.join(non_empty_files, "path", "left_anti").withColumn(
        "content", lit(b"")
    )
    return non_empty_files.unionByName(empty_files, allowMissingColumns=True)


def _path(url: Column) -> Column:
    """Percent-decode a file URL and strip its scheme, which Spark formats in two ways."""
    encoded_path = regexp_replace(url, r"^[^:/]+:/+", "/")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("path")
