"""Tests for the separate extract, load, cleanup and summary tasks, and for incremental loads."""

import json
import shutil
from pathlib import Path
from uuid import uuid4

import pytest

from spinledger.cli import main
from spinledger.jobs import ingest, task_chain
from spinledger.queries import charts
from spinledger.queries import ingest as ingest_queries
from spinledger.sources import tallies
from spinledger.sources.history import History
from spinledger.sources.storage import PathLocation
from spinledger.sources.tables import Table
from spinledger.sources.warehouse import Warehouse
from tests.builders import (
    make_feature_response,
    create_feature_responses_df,
    format_csv,
    list_data_files,
    history,
    item,
    make_play,
    poll,
    create_play_responses_df,
    collect_sorted_rows,
)
from tests.stops import stopping_at


@pytest.fixture
def responses(spark):
    items = [
        item("b", 3000, artists=[]),
        item("a", 410),
        item("a", 0),
        item("c", 5, name=None),
    ]
    play_responses = [
        poll(1, 1, 3060, items),
        poll(2, 1, 3120, items[1:2]),
        poll(3, 1, 3180, "<html>"),
    ]
    return create_play_responses_df(
        spark, play_responses * 2
    ), create_feature_responses_df(
        spark, [make_feature_response(1, 1, 3061, [{"id": "b", "key": 4}])]
    )


@pytest.fixture
def tables(spark, tmp_path, responses):
    """Return an input directory with one loaded play of track a, and polls adding two of a and one of b."""
    table_names = "play_history", "play_responses", "feature_responses"
    for name, df in zip(
        table_names, [history(spark, [make_play(1, "a", 0)]), *responses]
    ):
        df.write.parquet(f"{tmp_path}/in/{name}.parquet")
    return f"{tmp_path}/in"


def counts(summary_df):
    return collect_sorted_rows(summary_df, "track_id", "times_played")


@pytest.mark.parametrize(
    "place", ["{root}/other/{name}?format=orc", "catalog:{name}_{unique}"]
)
def test_cli_tasks_run_end_to_end(spark, tmp_path, tables, place):
    root = str(tmp_path / "warehouse")
    unique_suffix = uuid4().hex
    locations = {
        name: place.format(root=root, name=name, unique=unique_suffix)
        for name in ("history", "summary")
    }
    warehouse = Warehouse(spark, root, locations)

    def run_task(name, *options):
        location_args = ["--warehouse-dir", root, "--history", locations["history"]]
        main(["task", name, *location_args, *options], spark)

    run_task("import_history", "--data-dir", tables)
    run_task("extract", "--data-dir", tables)
    run_task("clean_up")
    assert list_data_files(warehouse.path("staging"))
    for _ in range(2):
        run_task("load")
        run_task("clean_up")
        run_task("summarise", "--summary", locations["summary"])
        run_task("extract", "--data-dir", tables)
        assert not list_data_files(warehouse.path("staging"))
        assert counts(warehouse.read("summary")) == [("a", 3), ("b", 1)]

    landing_partitions = {
        path.parent.name for path in list_data_files(warehouse.path("landed_extracts"))
    }
    assert landing_partitions == {"landing_day=2024-11-01", "landing_day=2024-11-03"}
    assert collect_sorted_rows(warehouse.read("history"), "track_id", "artists", "key")[
        -1
    ] == ("b", "", 4)
    assert collect_sorted_rows(
        warehouse.read("poll_quarantine"), "batch_id", "position"
    ) == [(1, 4)]
    shares_df = charts.track_play_shares(spark, tables, history=locations["history"])
    assert counts(shares_df) == [("a", 3), ("b", 1)]

    rollback_args = ["--since", "2024-11-03", "--report-dir", f"{tmp_path}/report"]
    run_task("roll_back", "--summary", locations["summary"], *rollback_args)
    assert counts(warehouse.read("summary")) == [("a", 1)]


def test_summary_task_between_hourly_runs_does_not_affect_their_results(
    spark, tables, warehouse
):
    for query in (
        ingest_queries.hourly_run,
        charts.top_tracks_summary,
        ingest_queries.hourly_run,
    ):
        assert counts(query(spark, tables, warehouse.root)) == [("a", 2), ("b", 1)]
    old_history_path = f"{tables}/play_history.parquet"
    assert counts(
        charts.top_tracks_summary(spark, tables, warehouse.root, old_history_path)
    ) == [("a", 1)]
    assert counts(ingest_queries.hourly_run(spark, tables, warehouse.root)) == [
        ("a", 2),
        ("b", 1),
    ]


def test_chain_recovers_from_interrupted_load_without_duplicates(warehouse, responses):
    with stopping_at(
        Table, "mark_derived_from", lambda *_: warehouse.history().exists()
    ):
        task_chain.run_chain(*responses, warehouse)
    for path in list_data_files(f"{warehouse.path('history')}/play_day=2024-11-04"):
        path.unlink()
    task_chain.run_chain(*responses, warehouse)
    assert counts(warehouse.read("summary")) == [("a", 3), ("b", 1)]
    files_before = list_data_files(warehouse.root)
    task_chain.run_chain(*responses, warehouse)
    assert list_data_files(warehouse.root) == files_before


def test_incremental_hourly_runs_do_not_scan_old_partitions_for_cursors_or_counts(
    spark, warehouse, monkeypatch
):
    warehouse.history().import_plays(
        history(spark, [make_play(1, "a", n * 1440) for n in range(9)])
    )
    warehouse.history().tallies()
    scanned_partitions = set()
    original_load = PathLocation.load

    def load_spy(storage, partitions=None):
        if storage.place.address == warehouse.path("history"):
            scanned_partitions.update(
                [("everything",)] if partitions is None else partitions
            )
        return original_load(storage, partitions)

    monkeypatch.setattr(PathLocation, "load", load_spy)
    monkeypatch.setattr(tallies, "LOADS_PER_FOLD", 2)
    for hour in (1, 2, 3):
        items = [item("a", 3000), item("a", 8 * 1440 + hour * 60)]
        ingest.hourly_run(
            create_play_responses_df(spark, [poll(hour, 1, 0, items)]),
            create_feature_responses_df(spark, []),
            warehouse,
        )
        assert counts(warehouse.read("summary")) == [("a", 9 + hour)]
    # The first partition is read for the top track's title, and the last to look up incoming keys.
    assert scanned_partitions == {("2024-11-02",), ("2024-11-10",)}


def test_track_totals_exclude_failed_load(spark, warehouse):
    history_table = warehouse.history()
    history_table.import_plays(history(spark, [make_play(1, "a", 0)]))
    history_table.tallies()
    with stopping_at(History, "append"):
        history_table.add(history(spark, [make_play(1, "b", 5)]), "stopped")
    assert counts(history_table.tallies().track_totals()) == [("a", 1)]


def test_deleted_history_is_rebuilt_without_stale_aggregates(warehouse, responses):
    ingest.backfill_history(*responses, warehouse)
    shutil.rmtree(warehouse.path("history"))
    ingest.backfill_history(*responses, warehouse)
    assert counts(warehouse.read("summary")) == [("a", 2), ("b", 1)]


def test_load_rejects_table_with_incompatible_layout(spark, tables, warehouse):
    unpartitioned_path = f"{tables}/play_history.parquet"
    spark.read.parquet(unpartitioned_path).write.saveAsTable("flat_history")
    for location in (unpartitioned_path, "catalog:flat_history"):
        assert counts(charts.top_tracks_summary(spark, tables, history=location)) == [
            ("a", 1)
        ]
        with pytest.raises(ValueError, match="Import its plays"):
            ingest_queries.run_task_chain(spark, tables, warehouse.root, location)


def test_cli_load_folders_loads_each_play_exactly_once(spark, tmp_path, warehouse):
    fetched_at_micros = "1730509200000000"
    raw_files = {
        f"json/1/5@{fetched_at_micros}@poll.json": json.dumps(
            {"items": [item("a", 0), item("b", 1), None]}
        ),
        "json/2/a+b é.json": json.dumps({"items": [item("a", 0)]}, indent=2),
        "json/2/6@0@broken.json": '{"items": [',
        "json/2/7@0@empty.json": "",
        "json/notes.json": "{}",
        "sound/x.json": json.dumps({"audio_features": [{"id": "b", "key": 3}]}),
        "csv/1/9@0@tracks_2024-11-02.csv": format_csv(
            [make_play(1, "a", 0, track_name="From CSV")] * 2
        ),
        "csv/1/8@0@tracks_2024-11-03.csv": "",
        "csv/1/tracks_2024-11-04.csv.tmp": format_csv([make_play(1, "z", 0)]),
    }
    for name, content in raw_files.items():
        Path(tmp_path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, name).write_text(content)
    dirs_by_flag = {
        "--plays-dir": "json",
        "--features-dir": "sound",
        "--csv-dir": "csv",
    }
    options = [
        f"{flag}={tmp_path}/{directory}" for flag, directory in dirs_by_flag.items()
    ]
    for _ in range(2):
        main(
            ["task", "load_folders", "--warehouse-dir", warehouse.root, *options], spark
        )
    stored_rows = collect_sorted_rows(
        warehouse.read("history"), "user_id", "track_name", "key"
    )
    assert stored_rows == [
        (1, "From CSV", None),
        (1, "Title b", 3),
        (2, "Title a", None),
    ]
    assert counts(warehouse.read("summary")) == [("a", 2), ("b", 1)]
    assert collect_sorted_rows(
        warehouse.read("refused_files"), "file_id", "verdict"
    ) == [(8, "bad_header")]
    quarantined_rows = collect_sorted_rows(
        warehouse.read("poll_quarantine"), "batch_id", "status"
    )
    assert quarantined_rows == [(5, "ok"), (6, "malformed"), (7, "malformed")]
