"""Tests for the warehouse output of batch jobs, including failure recovery and idempotency."""

import csv
from datetime import timedelta
from pathlib import Path

import pytest

from spinledger.jobs import (
    ingest,
    interchange,
    loading,
    maintenance,
    summaries,
    task_chain,
)
from spinledger.plans import charts
from spinledger.schemas import HISTORY_COLUMNS
from spinledger.sources.tables import Table
from tests.builders import (
    make_feature_response,
    create_feature_responses_df,
    timestamp_at,
    create_track_features_df,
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
from tests.stops import stopping_at


@pytest.fixture
def responses(spark):
    """Play and feature responses with stale, duplicate and invalid items and a simulated error."""
    items = [
        item("b", 430, artists=[]),
        item("a", 410),
        item("a", 0),
        item("c", 5, name=None),
    ]
    batches = [
        poll(1, 1, 480, items),
        poll(2, 1, 540, items[:2]),
        poll(3, 1, 600, "<html>"),
    ]
    return create_play_responses_df(spark, batches * 2), create_feature_responses_df(
        spark, [make_feature_response(1, 1, 481, [{"id": "b", "key": 4}])]
    )


@pytest.fixture
def started(spark, warehouse):
    """A warehouse whose history is seeded with two copies of the same play."""
    warehouse.history().import_plays(history(spark, [make_play(1, "a", 0)] * 2))
    return warehouse


def counts(warehouse):
    return collect_sorted_rows(warehouse.read("summary"), "track_id", "times_played")


def read_csv_records(path: Path) -> list[dict]:
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def test_hourly_run_lands_loads_and_summarises(started, responses):
    load_id = ingest.hourly_run(*responses, started)

    (landed_file,) = list_data_files(started.path("landing"))
    assert landed_file.parent.name == "landing_day=2024-11-02"
    assert [record["track_id"] for record in read_csv_records(landed_file)] == [
        "b",
        "a",
    ]
    loaded_df = started.history().loaded_by(load_id)
    assert collect_sorted_rows(loaded_df, "track_id", "artists", "key") == [
        ("a", "Ana", None),
        ("b", "", 4),
    ]
    assert counts(started) == [("a", 3), ("b", 1)]
    assert collect_sorted_rows(
        started.read("poll_quarantine"), "batch_id", "status", "missing"
    ) == [
        (1, "ok", "track_name"),
        (3, "malformed", None),
    ]

    files_before_rerun = list_data_files(started.root)
    assert ingest.hourly_run(*responses, started) is None
    assert list_data_files(started.root) == files_before_rerun


def test_rerun_updates_summary_after_failed_refresh(started, responses):
    summaries.refresh_summary(started)
    with stopping_at(ingest, "refresh_summary"):
        ingest.hourly_run(*responses, started)
    assert counts(started) == [("a", 2)]
    assert ingest.hourly_run(*responses, started) is None
    assert counts(started) == [("a", 3), ("b", 1)]


def test_rerun_after_partial_append_recovers_plays_older_than_cursor(
    spark, started, responses
):
    two_day_responses_df = create_play_responses_df(
        spark, [poll(1, 1, 4000, [item("c", 3000), item("b", 2000)])]
    )
    with stopping_at(Table, "write_note", when=lambda table, name, text: text == ""):
        ingest.hourly_run(two_day_responses_df, responses[1], started)
    for path in list_data_files(f"{started.path('history')}/play_day=2024-11-03"):
        path.unlink()
    ingest.hourly_run(two_day_responses_df, responses[1], started)
    assert counts(started) == [("a", 2), ("b", 1), ("c", 1)]


def test_extract_stages_newest_first_and_skips_empty_batches(
    spark, warehouse, responses
):
    history_df = history(spark, [make_play(1, "a", 0)])
    empty_responses_df = create_play_responses_df(
        spark, [poll(8, 1, 0, []), poll(9, 1, 0, None)]
    )
    assert task_chain.extract(
        empty_responses_df, responses[1], warehouse, history_df
    ).isEmpty()
    assert not Path(warehouse.path("staging")).exists() and not list_data_files(
        warehouse.root
    )

    task_chain.extract(*responses, warehouse, history_df)
    records = [
        row
        for path in list_data_files(warehouse.path("staging"))
        for row in read_csv_records(path)
    ]
    assert tuple(records[0])[:21] == HISTORY_COLUMNS
    assert [record["track_id"] for record in records] == ["b", "a", "b", "a"]


def test_history_backfill_is_idempotent(warehouse, responses):
    for _ in range(2):
        ingest.backfill_history(*responses, warehouse)
        assert counts(warehouse) == [("a", 2), ("b", 1)]


def test_strict_validation_fails_only_on_invalid_items(spark, warehouse, responses):
    clean_df = create_play_responses_df(
        spark, [poll(8, 1, 0, [item("a", 0)]), poll(9, 1, 0, None)]
    )
    assert ingest.validate_responses(clean_df, warehouse, strict=True).count() == 1
    with pytest.raises(ingest.InvalidPlaysError):
        ingest.validate_responses(responses[0], warehouse, strict=True)


def test_merge_inserts_late_arriving_plays_and_is_idempotent(spark, started):
    items = [item("a", 0), item("a", "2024-11-02T00:00:00Z"), item("late", -20_000)]
    responses_df = create_play_responses_df(
        spark, [poll(1, 1, 60, items), poll(2, 2, 60, items[:1])]
    )
    for expected_inserts in ([(1, "a"), (1, "late"), (2, "a")], []):
        load_id = ingest.merge_unseen_plays(
            responses_df, create_track_features_df(spark, {}), started
        )
        assert (
            collect_sorted_rows(
                started.history().loaded_by(load_id), "user_id", "track_id"
            )
            == expected_inserts
        )
    assert started.read("history").count() == 5


def test_landing_preserves_files_with_same_name_and_is_idempotent(spark, warehouse):
    staged_df = create_staged_files_df(
        spark,
        [
            make_staged_file(1, "one\r\n"),
            make_staged_file(2, ""),
            make_staged_file(3, "x", "latest.csv"),
        ],
    )
    for _ in range(2):
        loading.write_landed_files(staged_df, warehouse)
    assert collect_sorted_rows(
        warehouse.read("landed_files"), "content", "year", "month", "day"
    ) == [
        ("", "2024", "11", "02"),
        ("one\r\n", "2024", "11", "02"),
    ]


def test_load_appends_valid_files_and_reports_rejected_files(spark, started):
    valid_plays = [make_play(1, "a", 0)] * 2
    plays_with_bad_record = [make_play(1, "b", 0), make_play(1, "c", 0, key=5.5)]
    staged_files = [
        make_staged_file(1, valid_plays),
        make_staged_file(2, plays_with_bad_record),
        make_staged_file(3, valid_plays, "x.csv"),
        make_staged_file(4, "a,b"),
    ]
    loading.upload_and_load(create_staged_files_df(spark, staged_files), started)
    assert collect_sorted_rows(started.read("history"), "track_id") == [("a",)] * 4
    rejected_files = collect_sorted_rows(
        started.read("refused_files"), "file_id", "verdict"
    )
    assert rejected_files == [(2, "bad_records"), (3, "undated"), (4, "bad_header")]


@pytest.mark.parametrize("last_file_id", [1, 2])
def test_resumed_load_is_independent_of_interruption_point(
    spark, started, last_file_id
):
    refetched_play = make_play(1, "b", 5, upload_timestamp=timestamp_at(600))
    staged_df = create_staged_files_df(
        spark,
        [
            make_staged_file(1, [refetched_play, make_play(1, "c", 9)]),
            make_staged_file(2, [make_play(1, "b", 5)]),
        ],
    )
    loading.append_unseen_plays(staged_df, started, last_file_id)
    assert counts(started) == []
    loading.resume_load(staged_df, started)
    assert counts(started) == [("a", 2), ("b", 1), ("c", 1)]
    assert set(collect_sorted_rows(started.read("history"), "upload_timestamp")) == {
        (timestamp_at(60),)
    }


def test_record_recovery_quarantines_invalid_records_with_reasons(spark, warehouse):
    staged_file = make_staged_file(
        1, [make_play(1, "a", 0, key=5.5), make_play(1, "b", 0, artists="")]
    )
    staged_df = create_staged_files_df(
        spark, [staged_file | {"content": staged_file["content"] + 'c,d\ne,"f'}]
    )
    assert collect_sorted_rows(
        loading.recover_valid_records(staged_df, warehouse), "track_id", "key"
    ) == [("a", None)]
    reasons = collect_sorted_rows(
        warehouse.read("record_quarantine"), "record_no", "reason"
    )
    assert reasons == [
        (2, "missing:artists"),
        (3, "field_count"),
        (4, "unclosed_quote"),
    ]


def test_retention_expires_files_exactly_at_age_limit(spark, warehouse):
    staged_df = create_staged_files_df(
        spark, [make_staged_file(1, "é"), make_staged_file(2, "x")]
    )
    loading.apply_retention(
        staged_df, warehouse, timestamp_at(1) + timedelta(days=3), timedelta(days=3)
    )
    assert collect_sorted_rows(warehouse.read("expired_files"), "file_id", "bytes") == [
        (1, 2)
    ]


def test_compaction_recovers_from_failure_and_rewrites_only_new_partitions(
    spark, started
):
    with stopping_at(Table, "_save"):
        maintenance.compact_history(started)
    duplicate_with_new_id = make_play(1, "b", 2000, unique_id="other")
    started.history().add(
        history(spark, [make_play(1, "b", 2000), duplicate_with_new_id]), "later"
    )
    first_partition_files = list_data_files(
        f"{started.path('history')}/play_day=2024-11-02"
    )
    for _ in range(2):
        maintenance.compact_history(started)
    assert collect_sorted_rows(started.read("history"), "track_id", "copies") == [
        ("a", 2),
        ("b", 2),
    ]
    assert first_partition_files <= list_data_files(started.path("history"))


def test_feature_backfill_updates_only_rows_with_all_features_null(spark, started):
    started.history().add(
        history(spark, [make_play(1, "a", 1, key=3), make_play(1, "b", 2)]), "later"
    )
    features_df = create_track_features_df(spark, {"a": [0.5] * 7, "b": []})
    assert [
        maintenance.backfill_missing_features(features_df, started).count()
        for _ in "12"
    ] == [2, 0]
    stored_rows = collect_sorted_rows(started.read("history"), "track_id", "energy")
    assert stored_rows == [("a", None), ("a", 0.5), ("a", 0.5), ("b", None)]


def test_feature_upsert_is_idempotent(spark, warehouse):
    maintenance.import_track_features(
        create_track_features_df(spark, {"a": [0.1], "b": [0.1]}), warehouse
    )
    entries = [{"id": track, "danceability": 0.9} for track in "abc"]
    incoming_df = create_feature_responses_df(
        spark,
        [
            make_feature_response(1, 1, 0, entries[:1]),
            make_feature_response(2, 1, 1, entries[1:]),
        ],
    )
    for expected_actions in (["kept", "updated", "inserted"], ["kept"] * 3):
        merged_df = maintenance.upsert_track_features(incoming_df, warehouse)
        assert collect_sorted_rows(merged_df, "track_id", "action") == list(
            zip("abc", expected_actions)
        )
        stored_rows = collect_sorted_rows(
            warehouse.read("track_features"), "track_id", "danceability"
        )
        assert stored_rows == [("a", 0.1), ("b", 0.9), ("c", 0.9)]


def test_incremental_count_update_is_idempotent(spark, warehouse):
    maintenance.start_track_counts(history(spark, [make_play(1, "a", 0)]), warehouse)
    for _ in range(2):
        maintenance.add_to_track_counts(
            history(spark, [make_play(1, "a", -5)] * 2), "first", warehouse
        )
    assert collect_sorted_rows(warehouse.read("track_counts")) == [
        ("a", 1, 2, 3, timestamp_at(-5), timestamp_at(0))
    ]


def test_publish_summary_overwrites_existing_rows(spark, warehouse):
    for track in "ab":
        summaries.publish_summary(history(spark, [make_play(1, track, 0)]), warehouse)
    assert counts(warehouse) == [("b", 1)]


def test_ranked_summary_matches_sql_implementation(spark, warehouse):
    renamed_plays = [
        make_play(1, "k", 9, track_name="New", energy=0.5),
        make_play(2, "k", 0, track_name="Other"),
    ]
    plays_df = history(
        spark, [make_play(1, track, 0) for track in "lkjihgfedcba"] + renamed_plays
    )
    plays_df.createOrReplaceTempView("some_plays")
    summaries.publish_ranked_summary(plays_df.repartition(5), warehouse)
    summary_df = warehouse.read("ranked_summary")
    assert collect_sorted_rows(summary_df) == collect_sorted_rows(
        charts.ranked_top_tracks_sql(spark, "some_plays")
    )
    assert collect_sorted_rows(summary_df, "rank", "track_id") == list(
        enumerate("kabcdefghi", 1)
    )
    assert collect_sorted_rows(summary_df, "rank", "track_name", "energy")[0] == (
        1,
        "Title k",
        None,
    )
    assert len(list_data_files(warehouse.path("ranked_summary"))) <= 2


def test_exported_files_have_headers_and_are_sorted_newest_first(spark, tmp_path):
    plays_df = history(
        spark, [make_play(n % 3, "a", n * 37 % 3000) for n in range(200)]
    )
    interchange.export_history(plays_df, str(tmp_path / "export"))
    records_per_file = [read_csv_records(path) for path in list_data_files(tmp_path)]
    assert sum(map(len, records_per_file)) == 200
    for records in records_per_file:
        timestamps = [record["played_at"] for record in records]
        assert tuple(records[0]) == (*HISTORY_COLUMNS, "user_id")
        assert timestamps == sorted(timestamps, reverse=True)
