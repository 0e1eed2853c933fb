"""Tests for the physical plan properties that determine whether a query scales."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest

from spinledger.operators.graphs import personalized_page_rank
from spinledger.operators.joins import skew_join
from spinledger.plans import charts, habits, sequences, similarity, sound
from spinledger.session import setting
from tests.builders import history, make_play

HISTORY_QUERIES = [
    charts.ranked_top_tracks,
    charts.top_tracks_by_load_day,
    charts.weekly_chart,
    charts.play_shares,
    habits.cohorts,
    habits.time_totals,
    sequences.sessions,
    sequences.skip_rates,
    sound.listener_profiles,
]


def get_query_plan(df) -> str:
    spark = df.sparkSession
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        with redirect_stdout(io.StringIO()) as buffer:
            df.explain()
    return buffer.getvalue()


@pytest.fixture
def stored(spark, warehouse):
    warehouse.history().import_plays(
        history(spark, [make_play(1, "a", n * 1440) for n in range(5)])
    )
    return warehouse.history()


@pytest.mark.parametrize("build", HISTORY_QUERIES, ids=lambda build: build.__name__)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(inputs, build):
    plan = get_query_plan(build(inputs.history))
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specified)", plan
    )


@pytest.mark.parametrize(
    "build", [charts.listener_top_tracks, habits.recent_plays, similarity.co_listened]
)
def test_top_n_per_key_limit_is_applied_before_shuffle(inputs, build):
    assert re.search("WindowGroupLimit.*Partial", get_query_plan(build(inputs.history)))


def test_weekly_chart_computes_top_n_once_and_null_keys_have_no_previous_rank(spark):
    minutes_per_week = 7 * 1440
    plays = [
        make_play(1, "a", 0),
        make_play(1, "a", minutes_per_week),
        make_play(1, "a", minutes_per_week),
    ]
    plays += [
        make_play(1, "b", minutes, track_id=None) for minutes in (0, minutes_per_week)
    ]
    chart_df = charts.weekly_chart(
        history(spark, [*plays, make_play(1, "c", 0, played_at=None)])
    )
    actual = {(row.track_id, row.rank, row.previous_rank) for row in chart_df.collect()}
    assert actual == {
        (None, 1, None),
        ("a", 2, None),
        ("a", 1, 2),
        (None, 2, None),
        ("c", 1, None),
    }
    final_plan = get_query_plan(chart_df).partition("== Initial Plan ==")[0]
    assert len(re.findall("WindowGroupLimit.*Partial", final_plan)) == 1


def test_most_played_reads_one_column_and_avoids_full_sort(inputs):
    plan = get_query_plan(charts.most_played(inputs.history))
    assert "ReadSchema: struct<track_id:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_top_tracks_reads_titles_from_first_plays_only(stored):
    plan = get_query_plan(charts.top_tracks(stored.read()))
    assert re.search(r"PartitionFilters: [^\]]*= 2024-11-02", plan)
    assert "EqualTo(played_at," in plan


def test_date_range_prunes_partitions(spark, stored):
    stored.read().createOrReplaceTempView("by_day")
    totals_df = charts.track_totals_sql(
        spark, "by_day", date(2024, 11, 3), date(2024, 11, 3)
    )
    assert re.search(
        r"PartitionFilters: [^\]]*>= 2024-11-03[^\]]*<= 2024-11-04",
        get_query_plan(totals_df),
    )


def test_key_lookup_lists_only_relevant_partitions(spark, stored):
    missing_df = stored.lacking(
        history(spark, [make_play(1, "a", 0), make_play(1, "a", 1440)])
    )
    partition_dirs = {path.split("/")[-2] for path in missing_df.inputFiles()}
    assert partition_dirs == {"play_day=2024-11-02", "play_day=2024-11-03"}


def test_skew_join_triggers_no_job_during_planning(spark):
    failing_df = spark.range(9).filter("assert_true(id < 0) IS NULL")
    assert "Join" in get_query_plan(skew_join(failing_df, spark.range(9), ["id"]))


@pytest.mark.parametrize(
    "build",
    [
        lambda edges_df: personalized_page_rank(["hub"], edges_df, 1),
        lambda edges_df: skew_join(
            edges_df, edges_df.groupBy("node").count(), ["node"]
        ),
        lambda edges_df: skew_join(
            edges_df, edges_df.groupBy("node").count(), ["node"]
        ).distinct(),
    ],
    ids=["walk", "lookup", "lookup before an aggregation"],
)
def test_adaptive_execution_splits_remaining_skewed_partitions(spark, build):
    edges_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 50 = 0, string(id), 'hub') AS node",
        "string(id) AS target",
        "0.5D AS share",
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
        ),
    ):
        result_df = build(edges_df)
        result_df.toArrow()
    assert "skew=true" in get_query_plan(result_df)
