"""Streaming tests for late data, duplicate rows, restarts and replayed micro-batches."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from spinledger.plans import features, plays
from spinledger.queries.streams import stream_ingest_history
from spinledger.schemas import PLAY_HISTORY
from spinledger.sources.history import PLAY_KEY
from spinledger.sources.storage import conform_to_schema
from spinledger.sources.tables import Table
from spinledger.sources.warehouse import Warehouse
from spinledger.streaming import activity, charts, increments, ingestion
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
def deliver(spark, tmp_path):
    """Return a helper that appends a DataFrame to a source directory and streams from it."""

    def append_to_source(df, source_dir="inbox"):
        df.write.mode("append").parquet(str(tmp_path / source_dir))
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / source_dir))

    return append_to_source


@pytest.fixture
def twice(monkeypatch):
    """Process every micro-batch twice, simulating a replay after a failure just before commit."""

    def start_with_replay(stream, warehouse, name, handler, *options):
        def process_twice(*batch_args):
            handler(*batch_args)
            handler(*batch_args)

        return increments.start(stream, warehouse, name, process_twice, *options)

    for module in (activity, charts, ingestion):
        monkeypatch.setattr(module, "start", start_with_replay)


def test_ingest_appends_new_plays_enriched_with_features(spark, data_dir, inputs):
    appended_df = stream_ingest_history(spark, data_dir)
    fetched_df = plays.flatten_plays(inputs.play_responses)
    new_plays_df = fetched_df.join(inputs.history, list(PLAY_KEY), "left_anti")
    candidates_df = features.enrich(
        new_plays_df, features.latest_features(inputs.track_features)
    )
    assert collect_sorted_rows(appended_df, *PLAY_KEY) == sorted(
        set(collect_sorted_rows(new_plays_df, *PLAY_KEY))
    )
    assert set(collect_sorted_rows(appended_df)) <= set(
        collect_sorted_rows(candidates_df, *appended_df.columns)
    )


def test_late_play_is_appended_exactly_once(spark, warehouse, deliver, twice):
    features_df = create_track_features_df(spark, {"late": [0.25]})
    for batch_id, items in enumerate(
        [[item("a", 0), None], [item("a", 0), item("late", -200_000)]]
    ):
        stream = deliver(
            create_play_responses_df(spark, [poll(batch_id, 1, 60, items)])
        )
        query = ingestion.ingest_history(
            stream, lambda: features_df, warehouse, summarise=True
        )
        query.awaitTermination()
        assert warehouse.read("summary").count() == batch_id + 1
    stored_rows = collect_sorted_rows(
        warehouse.read("history"), "track_id", "danceability"
    )
    assert stored_rows == [("a", None), ("late", 0.25)]
    assert warehouse.read("poll_quarantine").count() == 1


def test_reload_completes_partially_loaded_file(spark, warehouse, deliver, twice):
    records = [make_play(1, "a", 0), make_play(1, "a", 0), make_play(1, "b", 2000)]
    staged_df = create_staged_files_df(
        spark, [make_staged_file(1, records), make_staged_file(2, "not a header")]
    )
    ingestion.load_staged_files(deliver(staged_df), warehouse).awaitTermination()
    for path in list_data_files(f"{warehouse.path('history')}/play_day=2024-11-03"):
        path.unlink()
    ingestion.load_staged_files(deliver(staged_df), warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.read("history"), "track_id") == [
        ("a",),
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(
        warehouse.read("refused_files"), "file_id", "verdict"
    ) == [(2, "bad_header")]


def test_redelivered_poll_is_counted_once_and_cursor_is_monotonic(
    spark, warehouse, deliver, twice
):
    first_response = poll(1, 1, 60, [item("a", 50)])
    for responses in (
        [first_response],
        [poll(2, 1, 9000, [item("a", 0)]), poll(3, 1, 9060, None), first_response],
    ):
        ingestion.listener_cursors(
            deliver(create_play_responses_df(spark, responses)), warehouse
        ).awaitTermination()
    cursor_ms = int(timestamp_at(50).timestamp() * 1000)
    assert collect_sorted_rows(warehouse.read("listener_cursors")) == [
        (1, 3, 1, timestamp_at(9000), cursor_ms)
    ]


def test_older_features_do_not_overwrite_newer_features(
    spark, warehouse, deliver, twice
):
    for response_id, minutes, entry in [
        (1, 60, {"id": "a"}),
        (2, 0, {"id": "a", "key": 5}),
    ]:
        stream = deliver(
            create_feature_responses_df(
                spark, [make_feature_response(response_id, None, minutes, [entry])]
            )
        )
        ingestion.latest_features(stream, warehouse).awaitTermination()
    stored_rows = collect_sorted_rows(
        warehouse.read("latest_features"), "response_id", "first_fetched_at", "key"
    )
    assert stored_rows == [(1, timestamp_at(0), None)]


def test_plays_join_features_regardless_of_arrival_order(
    spark, warehouse, deliver, twice
):
    def build_play_response(batch_id):
        return poll(batch_id, 1, batch_id * 14_400 - 5, [item("a", 0)])

    def build_feature_response(batch_id, delay_minutes):
        return make_feature_response(
            batch_id + delay_minutes,
            batch_id,
            batch_id * 14_400 - 5 + delay_minutes,
            [{"id": "a", "key": delay_minutes}],
        )

    for batch_id, feature_responses in [
        (1, [build_feature_response(2, 10)]),
        (2, [build_feature_response(1, 7), build_feature_response(1, 11)]),
    ]:
        streams = deliver(
            create_play_responses_df(spark, [build_play_response(batch_id)])
        ), deliver(create_feature_responses_df(spark, feature_responses), "other")
        ingestion.pair_plays_with_features(*streams, warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.read("paired_plays"), "batch_id", "key") == [
        (1, 7),
        (2, 10),
    ]


def test_late_plays_update_hourly_aggregates(spark, warehouse, deliver, twice):
    late_items = [item("a", "2024-11-02T00:00:00Z"), item("b", 59), item("b", 90_000)]
    for batch_id, items in enumerate([[item("a", 0)], [], late_items]):
        stream = deliver(create_play_responses_df(spark, [poll(batch_id, 1, 0, items)]))
        activity.hourly_plays(stream, warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.read("hourly_plays")) == [
        (timestamp_at(0), 2, 1),
        (timestamp_at(90_000), 1, 1),
    ]


def test_late_play_merges_sessions_that_end_days_apart(
    spark, warehouse, deliver, twice
):
    long_session_items = [item("a", minutes) for minutes in range(60, 4321, 30)]
    stream = deliver(
        create_play_responses_df(
            spark, [poll(1, 1, 0, [item("a", 0), *long_session_items])]
        )
    )
    activity.sessions(stream, warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.read("sessions"), "plays") == [(1,), (143,)]

    stream = deliver(
        create_play_responses_df(spark, [poll(2, 1, 0, [item("a", 0), item("b", 30)])])
    )
    with stopping_at(Table, "_publish"):
        activity.sessions(stream, warehouse).awaitTermination()
    activity.sessions(stream, warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.read("sessions").drop("last_day")) == [
        (1, timestamp_at(0), timestamp_at(4320), 145)
    ]


def test_track_metadata_comes_from_earliest_play_even_if_it_arrives_last(
    spark, warehouse, deliver
):
    charts.top_tracks(
        deliver(history(spark, [make_play(1, "a", 9)] * 2)), warehouse
    ).awaitTermination()
    stream = deliver(history(spark, [make_play(1, "a", -90_000, track_name="First")]))
    with stopping_at(Table, "overwrite"):
        charts.top_tracks(stream, warehouse).awaitTermination()
    charts.top_tracks(stream, warehouse).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read("summary"), "times_played", "track_name"
    ) == [(3, "First")]


def test_late_row_updates_only_its_seven_sliding_windows(
    spark, warehouse, deliver, twice
):
    for day_offset in (0, -6):
        stream = deliver(history(spark, [make_play(1, "a", day_offset * 1440)]))
        charts.trending_tracks(stream, warehouse).awaitTermination()
    counts_by_window = dict(
        collect_sorted_rows(
            warehouse.read("trending_tracks"), "window_start", "times_played"
        )
    )
    assert counts_by_window.pop(date(2024, 10, 27)) == 2
    assert list(counts_by_window.values()) == [1] * 12


def test_low_ranked_track_can_enter_top_ten(spark, warehouse, deliver, twice):
    for track_ids in ("abcdefghij" * 3 + "yz", "", "yzz", "z"):
        stream = deliver(
            history(spark, [make_play(1, track_id, 0) for track_id in track_ids])
        )
        charts.top_tracks(stream, warehouse).awaitTermination()
    expected = [*((track_id, 3) for track_id in "abcdefghi"), ("z", 4)]
    assert (
        collect_sorted_rows(warehouse.read("summary"), "track_id", "times_played")
        == expected
    )


def test_new_poll_rewrites_only_its_hourly_partition(spark, warehouse, deliver):
    def run_join(*responses):
        streams = deliver(create_play_responses_df(spark, responses)), deliver(
            create_feature_responses_df(spark, []), "other"
        )
        ingestion.pair_plays_with_features(*streams, warehouse).awaitTermination()
        return list_data_files(warehouse.path("paired_plays"))

    files_before = run_join(
        *[poll(hour, 1, hour * 60, [item("a", 0)]) for hour in range(4)]
    )
    assert len(files_before - run_join(poll(9, 2, 130, [item("a", 0)]))) == 1
    assert warehouse.read("paired_plays").count() == 5


def test_late_play_does_not_scan_later_session_partitions(spark, warehouse):
    recent_items = [item("a", day * 1440) for day in range(5)]
    activity.update_sessions(
        create_play_responses_df(spark, [poll(1, 1, 0, recent_items)]), 0, warehouse
    )
    original_contents = {
        path: path.read_bytes() for path in list_data_files(warehouse.path("sessions"))
    }
    for path in original_contents:
        path.write_bytes(b"unreadable for the length of this test")
    activity.update_sessions(
        create_play_responses_df(spark, [poll(2, 1, 0, [item("a", -150_000)])]),
        1,
        warehouse,
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert warehouse.read("sessions").count() == 6


def test_new_checkpoint_location_is_rejected_or_loads_new_data(
    spark, warehouse, deliver, tmp_path
):
    new_checkpoint_warehouse = Warehouse(
        spark, warehouse.root, {"progress": str(tmp_path / "new")}
    )
    response_stream = deliver(
        create_play_responses_df(spark, [poll(1, 1, 0, [item("a", 0)])])
    )
    history_stream = deliver(history(spark, [make_play(1, "a", 0)]), "plays")
    streams_by_query = dict.fromkeys(
        [activity.hourly_plays, activity.sessions], response_stream
    )
    streams_by_query |= {
        ingestion.listener_cursors: response_stream,
        charts.trending_tracks: history_stream,
    }
    for start_query, stream in streams_by_query.items():
        start_query(stream, warehouse).awaitTermination()
        with pytest.raises(increments.CheckpointMismatchError):
            start_query(stream, new_checkpoint_warehouse)

    for track_id, target in (("a", warehouse), ("b", new_checkpoint_warehouse)):
        stream = deliver(
            create_feature_responses_df(
                spark, [make_feature_response(1, 1, 0, [{"id": track_id}])]
            ),
            track_id,
        )
        ingestion.latest_features(stream, target).awaitTermination()
    assert warehouse.read("latest_features").count() == 2


def test_all_streams_handle_min_and_max_parseable_timestamps(spark, warehouse, deliver):
    timestamps = [
        "0001-01-01T00:00:00+08:00",
        "0001-01-01T00:00:00Z",
        "9999-12-31T23:59:59-08:00",
    ]
    fetched_at_col = lit(timestamps)[col("batch_id").cast("int")].cast("timestamp")
    play_responses_df = create_play_responses_df(
        spark, [poll(n, 1, 0, [item("a", ts)]) for n, ts in enumerate(timestamps)]
    )
    play_responses_df = play_responses_df.withColumn("fetched_at", fetched_at_col)
    feature_responses_df = create_feature_responses_df(
        spark, [make_feature_response(n, n, 0, [{"id": "a"}]) for n in range(3)]
    )
    records = [
        make_play(2, "a", 0, played_at=ts.replace("T", " ")) for ts in timestamps
    ]
    response_stream = deliver(play_responses_df)
    feature_stream = deliver(
        feature_responses_df.withColumn("fetched_at", fetched_at_col), "m"
    )
    history_stream = deliver(
        conform_to_schema(plays.flatten_plays(play_responses_df), PLAY_HISTORY), "rows"
    )
    staged_stream = deliver(
        create_staged_files_df(spark, [make_staged_file(1, records)]), "files"
    )

    cases = [
        (
            ingestion.ingest_history,
            [response_stream, lambda: create_track_features_df(spark, {})],
            "history",
            3,
        ),
        (ingestion.load_staged_files, [staged_stream], "history", 6),
        (ingestion.listener_cursors, [response_stream], "listener_cursors", 1),
        (ingestion.latest_features, [feature_stream], "latest_features", 1),
        (
            ingestion.pair_plays_with_features,
            [response_stream, feature_stream],
            "paired_plays",
            3,
        ),
        (activity.hourly_plays, [response_stream], "hourly_plays", 3),
        (activity.sessions, [response_stream], "sessions", 3),
        (charts.top_tracks, [history_stream], "summary", 1),
        (charts.trending_tracks, [history_stream], "trending_tracks", 15),
    ]
    for start_query, sources, table_name, expected_count in cases:
        start_query(*sources, warehouse).awaitTermination()
        assert warehouse.read(table_name).count() == expected_count, table_name
