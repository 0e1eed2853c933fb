"""Tests for listener erasure and load rollback, including interrupted and repeated runs."""

import pyarrow.parquet as pq
import pytest

from spinledger.jobs import loading, maintenance, removals, summaries, task_chain
from spinledger.plans.cursors import DEFAULT_CURSOR_MS
from spinledger.queries.charts import listener_top_tracks
from spinledger.sources.history import History
from spinledger.sources.storage import PathLocation
from spinledger.sources.warehouse import Warehouse
from spinledger.streaming import activity, charts, ingestion
from spinledger.streaming.increments import CheckpointMismatchError
from tests.builders import (
    create_feature_responses_df,
    timestamp_at,
    list_data_files,
    create_staged_files_df,
    history,
    item,
    make_play,
    poll,
    create_play_responses_df,
    collect_sorted_rows,
    make_staged_file,
)
from tests.reads import count_history_rows_read
from tests.stops import stopping_at

ERASED_USER_ID = 987_654_321


def epoch_ms_at(minutes: float) -> int:
    return int(timestamp_at(minutes).timestamp() * 1000)


def read_file_as_text(path) -> str:
    if path.suffix == ".csv":
        return path.read_text()
    return str(pq.ParquetFile(path).read().to_pylist())


def test_erasure_removes_listener_data_from_all_files(spark, warehouse):
    erased_plays = [
        make_play(ERASED_USER_ID, "a", -3000, track_name="Private"),
        make_play(ERASED_USER_ID, "Private", 5),
    ]
    plays_df = history(spark, [*erased_plays, make_play(1, "a", 5, artists="")])
    responses = [
        poll(1, ERASED_USER_ID, 90, [item("Private", 70), None]),
        poll(2, 1, 90, [item("b", 70)]),
    ]
    responses_df = create_play_responses_df(spark, responses)
    warehouse.history().import_plays(plays_df)
    task_chain.run_chain(
        responses_df, create_feature_responses_df(spark, []), warehouse
    )
    loading.write_landed_files(
        create_staged_files_df(
            spark,
            [
                make_staged_file(1, erased_plays, user_id=ERASED_USER_ID),
                make_staged_file(2, "x"),
            ],
        ),
        warehouse,
    )
    maintenance.start_track_counts(plays_df, warehouse)
    summaries.publish_ranked_summary(plays_df, warehouse)
    charts.update_trending_tracks(plays_df, 0, warehouse)
    activity.update_hourly_plays(responses_df, 0, warehouse)

    with stopping_at(PathLocation, "clear"):
        removals.erase_listener(ERASED_USER_ID, warehouse)
    removals.erase_listener(ERASED_USER_ID, warehouse)

    data_files = list_data_files(warehouse.root)
    for path in data_files:
        assert "Private" not in read_file_as_text(path) and str(
            ERASED_USER_ID
        ) not in read_file_as_text(path), path
    assert collect_sorted_rows(warehouse.read("history"), "track_id", "artists") == [
        ("a", ""),
        ("b", "Ana"),
    ]
    for table_name in ("summary", "ranked_summary", "track_counts"):
        assert collect_sorted_rows(
            warehouse.read(table_name), "track_id", "times_played"
        ) == [("a", 1), ("b", 1)]
    assert collect_sorted_rows(warehouse.read("landed_files"), "file_id") == [(2,)]
    assert collect_sorted_rows(warehouse.read("hourly_plays")) == [
        (timestamp_at(60), 1, 1)
    ]
    assert any(
        "Title b" in read_file_as_text(path)
        for path in data_files
        if path.suffix == ".csv"
    )

    for absent_user_id in (ERASED_USER_ID, 5):
        removals.erase_listener(absent_user_id, warehouse)
    assert list_data_files(warehouse.root) == data_files


def test_erasure_updates_listener_summaries_and_track_counts_without_extra_scans(
    spark, tmp_path
):
    retained_plays = [
        make_play(1, "a", 5),
        make_play(1, "a", 5),
        make_play(1, "a", 3000),
        make_play(None, "b", 0),
    ]
    plays_df = history(
        spark,
        [
            make_play(ERASED_USER_ID, "a", 0),
            make_play(ERASED_USER_ID, "c", 9),
            *retained_plays,
        ],
    )
    baseline_warehouse, full_warehouse, expected_warehouse = (
        Warehouse(spark, f"{tmp_path}/{n}") for n in range(3)
    )
    for warehouse in (baseline_warehouse, full_warehouse):
        warehouse.history().import_plays(plays_df)
    maintenance.start_track_counts(plays_df, full_warehouse)
    listener_top_tracks(spark, str(tmp_path), full_warehouse.root)
    maintenance.start_track_counts(history(spark, retained_plays), expected_warehouse)
    summaries.publish_listener_summaries(
        history(spark, retained_plays), expected_warehouse
    )

    with count_history_rows_read(baseline_warehouse) as baseline_rows_read:
        removals.erase_listener(ERASED_USER_ID, baseline_warehouse)
    with count_history_rows_read(full_warehouse) as full_rows_read:
        removals.erase_listener(ERASED_USER_ID, full_warehouse)
    for table_name in ("listener_summaries", "track_counts"):
        assert collect_sorted_rows(
            full_warehouse.read(table_name)
        ) == collect_sorted_rows(expected_warehouse.read(table_name))
    # Rows read: 6 to find the listener, 5 to rewrite one day partition, 4 to aggregate
    # and 3 from one day partition to look up titles.
    assert full_rows_read.value == baseline_rows_read.value == 6 + 5 + 4 + 3
    assert summaries.listener_summaries_are_current(full_warehouse)


@pytest.mark.parametrize(
    "cause, tracks",
    [("load", "abc"), ("other history", "ab"), ("stopped rollback", "a")],
)
def test_erasure_refreshes_stale_listener_summaries(
    spark, warehouse, tmp_path, cause, tracks
):
    plays_df = history(
        spark,
        [
            make_play(ERASED_USER_ID, "a", 0),
            make_play(1, "a", 0),
            make_play(1, "b", 600),
        ],
    )
    warehouse.history().import_plays(plays_df)
    listener_top_tracks(spark, str(tmp_path), warehouse.root)
    if cause == "load":
        warehouse.history().add(history(spark, [make_play(1, "c", 700)]), "later")
    elif cause == "other history":
        history(spark, [make_play(2, "z", 0)]).write.parquet(f"{tmp_path}/other")
        listener_top_tracks(spark, str(tmp_path), warehouse.root, f"{tmp_path}/other")
    else:
        with stopping_at(History, "_publish"):
            removals.roll_back_loads(timestamp_at(600), warehouse)
    removals.erase_listener(ERASED_USER_ID, warehouse)
    expected = [(1, track) for track in tracks]
    assert (
        collect_sorted_rows(warehouse.read("listener_summaries"), "user_id", "track_id")
        == expected
    )


def test_erasing_the_only_listener_leaves_empty_tables(spark, warehouse):
    plays_df = history(spark, [make_play(ERASED_USER_ID, "a", 0)])
    warehouse.history().import_plays(plays_df)
    maintenance.start_track_counts(plays_df, warehouse)
    summaries.publish_listener_summaries(plays_df, warehouse)
    summaries.publish_weekly_chart(plays_df, warehouse)
    removals.erase_listener(ERASED_USER_ID, warehouse)
    for table_name in (
        "history",
        "track_counts",
        "listener_summaries",
        "weekly_chart",
        "summary",
    ):
        assert warehouse.read(table_name).isEmpty()


def test_stream_cannot_resume_from_stale_checkpoint_after_erasure(
    spark, warehouse, tmp_path
):
    plays_df = history(spark, [make_play(1, "a", 0), make_play(2, "b", 0)])
    plays_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(plays_df.schema).parquet(f"{tmp_path}/inbox")
    warehouse.history().import_plays(plays_df)
    charts.top_tracks(stream_df, warehouse).awaitTermination()
    removals.erase_listener(2, warehouse)
    assert collect_sorted_rows(warehouse.read("summary"), "track_id") == [("a",)]
    with pytest.raises(CheckpointMismatchError):
        charts.top_tracks(stream_df, warehouse)


def test_rollback_removes_plays_by_upload_timestamp(spark, warehouse):
    def make_late_play(*args):
        return make_play(*args, upload_timestamp=timestamp_at(6000))

    retained_plays = [
        make_play(1, "a", 100),
        make_play(1, "a", 100),
        make_play(3, "c", 0, upload_timestamp=timestamp_at(5999.999)),
    ]
    rolled_back_plays = [
        make_late_play(1, "a", 100),
        make_late_play(1, "b", 100.00001),
        make_late_play(1, "b", 50),
        make_late_play(1, "b", 3000),
    ]
    warehouse.history().import_plays(
        history(spark, [*retained_plays, *rolled_back_plays, make_late_play(2, "b", 0)])
    )
    responses_df = create_play_responses_df(spark, [poll(1, 1, 0, [item("b", 3000)])])
    ingestion.update_listener_cursors(responses_df, 0, warehouse)

    with stopping_at(History, "rewrite"):
        removals.roll_back_loads(timestamp_at(6000), warehouse)
    assert collect_sorted_rows(
        removals.roll_back_loads(timestamp_at(6000), warehouse)
    ) == [
        (1, 2, 4, epoch_ms_at(3000), epoch_ms_at(100), 1, 2),
        (2, 0, 1, epoch_ms_at(0), DEFAULT_CURSOR_MS, 1, 0),
        (3, 1, 0, epoch_ms_at(0), epoch_ms_at(0), 0, 0),
    ]
    assert collect_sorted_rows(
        warehouse.read("summary"), "track_id", "times_played"
    ) == [("a", 2), ("c", 1)]
    assert collect_sorted_rows(warehouse.read("listener_cursors"), "cursor_ms") == [
        (epoch_ms_at(100),)
    ]
    assert collect_sorted_rows(warehouse.history().tallies().latest_plays()) == [
        (1, timestamp_at(100)),
        (3, timestamp_at(0)),
    ]

    data_files = list_data_files(warehouse.root)
    removals.roll_back_loads(timestamp_at(6000), warehouse)
    assert list_data_files(warehouse.root) == data_files
