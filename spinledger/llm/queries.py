"""Queries that run each corpus operator on full tables with production settings.

The data directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id,
embedding), each stored as ``<name>.parquet``. The SQL files next to this module define the exact
results for DuckDB.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    regexp_extract,
    regexp_replace,
    sha2,
    trim,
)

from spinledger.llm import decontamination, mixing, quality, toxicity, urls
from spinledger.llm.encoders import token_count
from spinledger.llm.frames import in_fold, checkpoint_and_clean_shuffle, word_count
from spinledger.llm.host_reputation import host_reputation, classify_urls
from spinledger.llm.near_duplicates import cluster_near_duplicates
from spinledger.llm.ppm import ppm_scores
from spinledger.llm.substrings import remove_repeated_passages
from spinledger.llm.token_lengths import length_histogram
from spinledger.llm.top_k import exact_top_k, quantize
from spinledger.llm.unigrams import unigram_scores

SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY = "byte_bpe_50k.tiktoken"
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_sql_definition(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def fit_quality_ranker(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.Ranker:
    """Fit the ranker on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels")
    return quality.fit_to_labels(docs, labels.filter(~in_fold(3, 1)))


def build_sizes_and_mix_plan(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts and a mixing plan targeting the same total word count.

    Sources are weighted by cycling through ``SOURCE_WEIGHTS``.
    """
    sizes = checkpoint_and_clean_shuffle(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sources = mixing.with_cycled_weights(mixing.source_sizes(sizes), SOURCE_WEIGHTS)
    return sizes, mixing.hash_thresholds(
        sizes, mixing.source_targets(sources, max_epochs=3)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% five-word shingle similarity, keeping one per cluster."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    ranked = quality.rank_documents(docs, fit_quality_ranker(spark, docs, data_dir))
    held_out = in_fold(3, 1).alias("held_out")
    return ranked.select("doc_id", held_out, "score", "predicted", "strength")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the weighted source mix, including repeats."""
    sizes, plan = build_sizes_and_mix_plan(read_table(spark, data_dir, "documents"))
    sampled_words = (col("copies") * col("doc.size")).alias("taken")
    return mixing.with_copies(sizes, plan).select(
        "doc_id", "doc.size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_lengths(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Build the token length histogram, with the truncation loss of each length as a context limit.

    ``vocabulary`` is a file path. It defaults to ``VOCABULARY`` under ``TOKENIZER_DIR``.
    """
    vocabulary = (
        vocabulary or f"file:{Path(os.environ['TOKENIZER_DIR'], VOCABULARY).absolute()}"
    )
    docs = read_table(spark, data_dir, "documents")
    return length_histogram(docs, token_count(spark, "text", vocabulary))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    A page whose path ends in the id of a labelled document inherits that document's label: the
    page is bad if the document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", greatest(col("quality") == 0, col("toxic") == 1).alias("is_bad")
    )
    doc_id = regexp_extract(urls.url_path("url"), r"/(\d+)(\.\w+|/)?\z", 1).try_cast(
        "long"
    )
    labelled_pages = pages.withColumn("doc_id", doc_id).join(labels, "doc_id", "left")
    return classify_urls(pages, host_reputation(labelled_pages), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict overall and per-category toxicity probabilities, training on 2/3 of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(3, 1))
    sample = toxicity.with_seeded_categories(
        toxicity.build_training_sample(docs, labels, ["toxic"])
    )
    chain = toxicity.fit_chain(sample, [*toxicity.SEED_WORDS, "toxic"])
    return toxicity.predict_toxicity(docs, chain).select(
        "doc_id",
        (col("toxic") >= 0.5).alias("is_toxic"),
        col("toxic").alias("score"),
        *toxicity.SEED_WORDS,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's unigram and PPM log10 probabilities, training on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(10, 0)
    baseline_scores = unigram_scores(docs, ~held_out).withColumnRenamed(
        "score", "base_score"
    )
    return baseline_scores.join(ppm_scores(docs, ~held_out), "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_symbol",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word sequence found in an earlier document and hash the remaining words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # Normalize whitespace, skipping single spaces since they need no replacement.
    normalized_text = trim(regexp_replace("text", r"\s\s+|[\x09-\x0D]", " "))
    return remove_repeated_passages(docs, window=13, report="report").select(
        "doc_id",
        "report.n_words",
        "report.n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five others with the highest quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return exact_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or as a template match."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    matches = decontamination.benchmark_matches(docs, benchmark, longest_only=True)
    return decontamination.contamination_report(docs, matches)
