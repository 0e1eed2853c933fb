"""End-to-end tests of the five pipeline stages on a synthetic corpus with one case per stage."""

from random import Random

import pytest
from pyspark.sql.functions import count, expr, length

import corpus_pipeline
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    create_df,
)


def write_tables(
    spark, directory, texts: dict, extra_rows=(), labels=(), benchmark_items=()
) -> str:
    source = expr("elt(doc_id % 3 + 1, 'a', 'b', NULL)")
    metadata_columns = {"source": source, "n_chars": length("text")}
    tables = {
        "documents": create_documents_df(spark, texts, *extra_rows).withColumns(
            metadata_columns
        ),
        "labels": create_df(spark, "doc_id long, quality int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", enumerate(benchmark_items)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    rng = Random(0)
    texts = {n: generate_text(rng, 200) for n in range(60)}
    benchmark_item = generate_text(rng, 25)
    unique_text = generate_text(rng, 150)
    texts |= {n: "BUY NOW!! " * n for n in range(100, 110)} | {110: None, 111: " "}
    texts |= {200: texts[0], 201: apply_random_edits(rng, texts[0], 2)}
    texts |= {
        300: f"{unique_text} {' '.join(texts[1].split()[:60])}",
        301: f"{texts[2]} {texts[3]}",
    }
    texts |= {400: f"{generate_text(rng, 150)} {benchmark_item}"}
    labels = [(n, int(n < 100)) for n in [*range(30), *range(100, 105)]]
    input_dir = write_tables(
        spark,
        tmp_path,
        texts,
        [(5, texts[5]), (None, benchmark_item)],
        labels,
        [benchmark_item],
    )

    docs = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    ids, dropped_by_stage = set(texts), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, input_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_df.dtypes
        remaining_ids = {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}
        ids, dropped_by_stage[name] = remaining_ids, ids - remaining_ids
    assert list(dropped_by_stage.values()) == [
        set(range(100, 112)),
        {200, 201},
        {301},
        {400},
    ]
    expected_texts = {n: texts[n] for n in range(60)} | {300: f"{unique_text} "}
    expected = [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == expected

    mixed_df = corpus_pipeline.mix_sources(spark, docs, input_dir)
    counts_by_source = dict(
        collect_sorted_rows(mixed_df.groupBy("source").agg(count("*").alias("n")))
    )
    assert counts_by_source == pytest.approx({"a": 10, "b": 20, None: 30}, abs=1)


def test_empty_input_returns_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}))
    assert mixed_df.isEmpty() and mixed_df.columns[:2] == ["doc_id", "text"]
