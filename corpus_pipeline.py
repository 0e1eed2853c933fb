"""Build a training mix from raw documents using five ``spinledger.llm`` stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables,
and processes the previous stage's output. All but the last preserve the columns of ``docs``.
Rows without a ``doc_id`` are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from spinledger.llm import decontamination, mixing, near_duplicates, quality, substrings
from spinledger.llm.frames import WORD_PATTERN
from spinledger.llm.queries import (
    fit_quality_ranker,
    read_table,
    build_sizes_and_mix_plan,
)
from spinledger.sources.scratch import scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents. Null texts and texts without words rank lowest."""
    return quality.drop_low_quality(docs, fit_quality_ranker(spark, docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (at least 80% similar), keeping the lowest id."""
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document.

    Documents left without words are dropped. ``n_chars`` is recomputed if the column exists.
    """
    deduped = substrings.remove_repeated_passages(docs, window=50).filter(
        col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, verbatim or re-parameterised."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight. ``epoch`` numbers a document's copies."""
    _, plan = build_sizes_and_mix_plan(docs)
    return mixing.sample_mix(docs, plan)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each output to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
