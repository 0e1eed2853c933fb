"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    regexp_count,
    zeroifnull,
)

from spinledger.session import setting
from spinledger.sources.scratch import checkpoint, scratch_path, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_columns``, dropping null ids."""
    doc_id = col("doc_id").cast("long")
    text = coalesce("text", lit(""))
    return docs.filter(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"), text.alias("text"), *extra_columns
    )


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def exclude_doc_ids(
    docs: DataFrame, find_excluded: Callable[[], DataFrame]
) -> DataFrame:
    """Anti-join ``docs`` on the ids returned by ``find_excluded``, preserving all columns.

    Only the ids are retained from the callback's scratch data. Materializing them gives Spark their
    size, so it can broadcast a small id set and avoid shuffling the texts.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "ids")
    with scratch_scope(spark), setting(spark, _SHUFFLE_CLEANUP, "true"):
        find_excluded().select("doc_id").hint("rebalance").write.parquet(path)
    ids = spark.read.parquet(path)
    return docs.filter(isnotnull("doc_id")).join(
        ids, docs["doc_id"] == ids["doc_id"], "left_anti"
    )


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its shuffle files, which would otherwise remain on disk."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return checkpoint(df)
