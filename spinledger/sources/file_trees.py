"""Distributed listing and reading of directory trees with any number of files.

Spark's file readers hold the name and status of every file in a single process's memory. This module
stores them as rows instead: tasks list directories level by level, and other tasks read the files.
"""

import os
import re
from collections import Counter
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from spinledger.sources.scratch import checkpoint

# Target number of paths opened and bytes read per task.
PATHS_PER_TASK = 10_000
BYTES_PER_TASK = 32 * 2**20

ENTRIES_PER_BATCH = 10_000

# Names that Spark's readers also skip: hidden files, in-progress copies and invalid Unicode.
_IGNORED_NAME_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z|[\ud800-\udfff]")

# Glob syntax that only Hadoop supports.
_HADOOP_GLOB = re.compile(r"[{\\]|\[\^")

_ENTRY_COLUMNS = {
    "path": "string",
    "is_folder": "boolean",
    "bytes": "long",
    "changed_ms": "long",
}


def can_read_tree(url: str, pattern: str) -> bool:
    """Return whether the URL is a directory Arrow can access and the pattern is a plain glob."""
    try:
        filesystem, base_path = fs.FileSystem.from_uri(url)
        is_dir = filesystem.get_file_info(base_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False
    return is_dir and not _HADOOP_GLOB.search(pattern)


def read_tree(spark: SparkSession, url: str, pattern: str) -> DataFrame:
    """Recursively read files with matching names into ``path``, ``changed_ms`` and ``content``.

    Paths are relative to the URL, with a leading slash. Each file is read once, even if empty.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(url)
        for batch in batches:
            contents = [
                _read_bytes(filesystem, base_path + path)
                for path in batch["path"].to_pylist()
            ]
            yield batch.append_column("content", pa.array(contents, pa.binary()))

    files = _list_tree(spark, url, pattern).select("path", "changed_ms")
    # Without a checkpoint, Spark would estimate the size of the contents from the file listing.
    return checkpoint(
        files.mapInArrow(read_files, "path string, changed_ms long, content binary")
    )


def _list_tree(spark: SparkSession, url: str, pattern: str) -> DataFrame:
    """List matching files breadth-first and repartition the entries for reading."""

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(url)
        matches = (
            (f"{directory}/{name}", is_dir, size, mtime_ns // 10**6)
            for batch in batches
            for directory in batch["path"].to_pylist()
            for name, is_dir, size, mtime_ns in _entries(
                filesystem, base_path + directory
            )
            if not _IGNORED_NAME_PATTERN.search(name)
            and (is_dir or fnmatchcase(name, pattern))
        )
        for entries in batched(matches, ENTRIES_PER_BATCH):
            yield pa.record_batch(dict(zip(_ENTRY_COLUMNS, zip(*entries))))

    schema = ", ".join(map(" ".join, _ENTRY_COLUMNS.items()))
    levels = []
    directories = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    totals = Counter()
    while True:
        listing = directories.select("path").mapInArrow(list_directories, schema)
        # A single task lists each directory, so repartition to avoid skew from large ones.
        level, metrics = _checkpoint_level(
            listing.repartition(spark.sparkContext.defaultParallelism)
        )
        levels.append(level)
        totals.update(metrics)
        if not metrics["folders"]:
            files = reduce(lambda a, b: a.union(b), levels).filter("NOT is_folder")
            return _repartition_entries(files, totals["files"], totals["file_bytes"])
        directories = _repartition_entries(
            level.filter("is_folder"), metrics["folders"], metrics["folder_bytes"]
        )


def _checkpoint_level(entries: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint entries, collecting file and directory counts and sizes during the write."""
    metrics, observation = [], Observation()
    for kind, condition in (("folder", col("is_folder")), ("file", ~col("is_folder"))):
        metrics.append(count_if(condition).alias(f"{kind}s"))
        metrics.append(
            zeroifnull(F.sum(when(condition, col("bytes")))).alias(f"{kind}_bytes")
        )
    checkpointed = checkpoint(entries.observe(observation, *metrics))
    return checkpointed, observation.get


def _repartition_entries(entries: DataFrame, count: int, size: int) -> DataFrame:
    """Repartition entries based on their count and total size in bytes."""
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, count // PATHS_PER_TASK, size // BYTES_PER_TASK)
    return entries.repartition(min(num_partitions, count) or 1)


def _entries(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[tuple[str, bool, int, int]]:
    """Yield ``(name, is_dir, size, mtime_ns)`` for each entry in a directory."""
    if isinstance(filesystem, fs.LocalFileSystem):
        # Unlike Arrow's listing, scandir does not load all entries into memory at once.
        with os.scandir(directory) as entries:
            for entry in entries:
                if entry.is_dir() or entry.is_file():
                    yield entry.name, entry.is_dir(), entry.stat().st_size, entry.stat().st_mtime_ns
    else:
        for info in filesystem.get_file_info(fs.FileSelector(directory)):
            if info.is_file or info.type == fs.FileType.Directory:
                yield info.base_name, not info.is_file, info.size or 0, info.mtime_ns or 0


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        return file.read()
