"""Tests for weighted source targets, and for hash thresholds against a sort-based reference."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import shiftrightunsigned, xxhash64, zeroifnull

from spinledger.llm import mixing
from tests.builders import collect_sorted_rows
from tests.llm.corpora import create_df, add_conflicting_columns

SIZES_SCHEMA = "doc_id long, source string, size long"


def build_sampling_plan(sizes_df, budgets=(1.0,)):
    sources_df = mixing.with_cycled_weights(mixing.source_sizes(sizes_df), (1, 2, 3))
    return mixing.hash_thresholds(sizes_df, mixing.source_targets(sources_df, budgets))


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "～", "🎵", None]
    sources_df = create_df(spark, "source string", zip(reversed(names)))
    weights = dict(
        collect_sorted_rows(mixing.with_cycled_weights(sources_df, (1, 2, 3)))
    )
    assert [weights[name] for name in names] == [1, 2, 3, 1, 2, 3]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("a", 930, 1.0),
        ("b", 10, 3.0),
        ("c", 60, 0.5),
        ("d", 0, 2.0),
        ("e", 0, None),
    ]
    sources_df = create_df(
        spark, "source string, source_size long, weight double", rows
    )
    actual = collect_sorted_rows(
        mixing.source_targets(sources_df, (0, 1, 9)), "budget", "source", "target"
    )
    expected = [*[0] * 5, 790, 30, 180, 0, 0, 2790, 30, 180, 0, 0]
    assert [target for *_, target in actual] == pytest.approx(expected)


def test_thresholds_match_sorting_by_hash_and_samples_nest_across_budgets(spark):
    rng = Random(0)
    sources = ["hot"] * 6000 + ["small"] * 20 + [None] * 900 + ["single"]
    rows = [
        (n, source, rng.choice([None, 0, 1, 30, 700]))
        for n, source in enumerate(sources)
    ]
    rows += [rows[0], (None, "hot", 10**6), (-1, "silent", 0), (-2, "hot", 50_000)]
    sizes_df = add_conflicting_columns(create_df(spark, SIZES_SCHEMA, rows))
    mixed_df = mixing.with_copies(sizes_df, build_sampling_plan(sizes_df, (0.2, 1.0)))
    sampling_hash = shiftrightunsigned(xxhash64("seed", "doc_id"), 1).alias("place")
    result_pdf = (
        mixed_df.select("*", sampling_hash, zeroifnull("doc.size").alias("size"))
        .drop("doc")
        .toPandas()
    )
    assert len(result_pdf) == 2 * (len(rows) - 1)

    for _, group in result_pdf.sort_values("place").groupby(
        ["source", "budget"], dropna=False
    ):
        target, size_by_hash = (
            round(group["target"].iloc[0]),
            group.groupby("place")["size"].sum(),
        )
        cumulative_sizes = accumulate(list(size_by_hash) * 3, initial=0)
        sampled_size = (group["copies"] * group["size"]).sum()
        assert abs(sampled_size - target) == min(
            abs(total - target) for total in cumulative_sizes
        )
        assert group["copies"].is_monotonic_decreasing and group["copies"].max() <= 3
    copies = result_pdf.pivot_table("copies", "doc_id", "budget")
    assert (copies[0.2] <= copies[1.0]).all()


def test_sample_mix_upsamples_documents_and_preserves_columns(spark):
    rows = [(1, "a", 10), (2, "a", 10), (3, "b", 10)]
    docs = add_conflicting_columns(create_df(spark, SIZES_SCHEMA, rows))
    mixed_df = mixing.sample_mix(docs, build_sampling_plan(docs))
    assert mixed_df.columns == [*docs.columns, "epoch"]
    actual = collect_sorted_rows(mixed_df, "source", "epoch", "threshold")
    assert actual == [
        ("a", 1, "threshold"),
        ("b", 1, "threshold"),
        ("b", 2, "threshold"),
    ]


def test_empty_input_returns_empty_sampling_plan(spark):
    assert (
        collect_sorted_rows(build_sampling_plan(create_df(spark, SIZES_SCHEMA, [])))
        == []
    )
