"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spinledger.sources.files import UniqueFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(_local_temp_dir().name)
    return sc.getCheckpointDir()


@cache
def _local_temp_dir() -> TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return TemporaryDirectory(prefix="spinledger-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active ``scratch_scope``, or else the checkpoint directory."""
    return f"{_active_scope.get() or get_checkpoint_dir(spark)}/{label}-{uuid4().hex}"


def checkpoint(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back, so it survives executor loss.

    Parquet allows column pruning downstream and gives Spark an accurate size for join planning.
    ``spark`` is the session to read with and defaults to the DataFrame's own.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession | None = None) -> Iterator[None]:
    """Delete the checkpoints created in a ``with`` block or decorated function on exit."""
    spark = spark or SparkSession.active()
    scratch_dir = UniqueFolder(spark, get_checkpoint_dir(spark), "job")
    token = _active_scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _active_scope.reset(token)
        scratch_dir.remove()
