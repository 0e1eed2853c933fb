"""Tests for the corpus queries on the sample tables, against reference SQL or held-out labels."""

import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnotnull, when

from spinledger.llm import queries
from spinledger.llm.frames import in_fold
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def definition(data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").to_view(name)
        ids = [
            doc_id
            for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids]
        connection.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
        yield lambda name: connection.sql(
            queries.read_sql_definition(name)
        ).to_arrow_table()


@pytest.fixture(scope="module")
def held_out_labels(spark, data_dir):
    return queries.read_table(spark, data_dir, "labels").where(in_fold(3, 1))


def compute_matching_fraction(df, condition: str) -> float:
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "name", ["near_duplicates", "repeated_passages", "top_inner_products"]
)
def test_query_matches_reference_sql(spark, data_dir, definition, name):
    assert_same_rows(
        getattr(queries, name)(spark, data_dir).toArrow(), definition(name)
    )


def test_word_frequency_scores_match_reference_sql(spark, data_dir, definition):
    actual = queries.language_model_scores(spark, data_dir).toArrow()
    expected = definition("word_frequency_scores")
    assert_same_rows(actual.select(expected.column_names), expected)
    held_out_pdf = actual.filter(actual["held_out"]).to_pandas()
    assert (held_out_pdf["score"] < 0).all() and held_out_pdf[
        "bits_per_symbol"
    ].median() < 3


def test_url_rules_match_reference_sql(spark, data_dir, definition):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    expected = definition("url_rules")
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    )
    assert_same_rows(rule_verdicts_df.select(expected.column_names).toArrow(), expected)
    assert (
        compute_matching_fraction(
            verdicts_df, "verdict IN ('allow', 'block') AND bad_rate < 0.5"
        )
        == 1
    )


def test_quality_accuracy_on_held_out_labels(spark, data_dir, held_out_labels):
    labeled_df = queries.quality_scores(spark, data_dir).join(held_out_labels, "doc_id")
    assert (
        compute_matching_fraction(labeled_df, "held_out AND predicted = quality")
        >= 0.98
    )


def test_toxicity_false_positive_rate_and_recall_on_held_out_labels(
    spark, data_dir, held_out_labels
):
    labeled_df = queries.toxicity_scores(spark, data_dir).join(
        held_out_labels, "doc_id"
    )
    assert compute_matching_fraction(labeled_df.where("toxic = 0"), "is_toxic") <= 0.02
    assert compute_matching_fraction(labeled_df.where("toxic = 1"), "is_toxic") >= 0.6


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, data_dir):
    mix_pdf = queries.source_mix(spark, data_dir).toPandas()
    sources_pdf = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert (
        (sources_pdf["taken"] - sources_pdf["target"]).abs()
        <= sources_pdf["size"] / 2 + 1
    ).all()
    assert sources_pdf["target"].sum() == pytest.approx(mix_pdf["size"].sum())


def test_length_histogram_counts_every_document(spark, data_dir):
    total_docs = queries.token_lengths(spark, data_dir).agg(F.sum("n_docs")).first()[0]
    assert total_docs == queries.read_table(spark, data_dir, "documents").count()


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    items = [
        row.text for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    docs = queries.read_table(spark, data_dir, "documents").collect()
    contaminated_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged = queries.benchmark_leaks(spark, data_dir).where("contaminated").collect()
    assert contaminated_ids and {row.doc_id for row in flagged} == contaminated_ids
