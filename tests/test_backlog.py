"""Tests for how much data a load from raw directories reads. All files are synthetic."""

import json

from spinledger.jobs.backlog import load_folders
from spinledger.sources import file_trees
from tests.builders import format_csv, history, item, make_play, collect_sorted_rows
from tests.reads import count_history_rows_read, counting_rows


def write_files(root, contents: dict[str, str]) -> None:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)


def test_backlog_load_scans_history_once_for_existing_plays(spark, warehouse, tmp_path):
    existing_plays = [
        make_play(1, "a", 0),
        make_play(1, "a", 0),
        make_play(None, "b", 1),
    ]
    history_table = warehouse.history()
    history_table.import_plays(history(spark, existing_plays))
    history_table.tallies()
    items = [item("a", 0), item("b", 1), item("b", 1), item("d", 3, name=None), None]
    raw_files = {
        "json/1/5@0@poll.json": json.dumps({"items": items}),
        "json/1/6@0@empty.json": "",
        "csv/2/9@0@tracks_2024-11-02.csv": format_csv([make_play(2, "c", 2)] * 2),
    }
    write_files(tmp_path, raw_files)

    with count_history_rows_read(warehouse) as rows_read:
        load_id = load_folders(warehouse, f"{tmp_path}/json", csv_dir=f"{tmp_path}/csv")
    assert collect_sorted_rows(
        history_table.loaded_by(load_id), "user_id", "track_id"
    ) == [(1, "b"), (2, "c")]
    summary = collect_sorted_rows(warehouse.read("summary"), "track_id", "times_played")
    assert summary == [("a", 2), ("b", 2), ("c", 1)]
    # After the scan, the summary reads titles from the only day partition, now two rows larger.
    assert rows_read.value == len(existing_plays) + (len(existing_plays) + 2)


def test_listing_checkpoint_is_read_only_to_open_directories_and_files(spark, tmp_path):
    write_files(
        tmp_path, {"top.json": "", "1/a.json": "{}", "1/b.json": "{}", "2/a.json": "{}"}
    )
    with counting_rows(spark, file_trees, "checkpoint") as rows_read:
        files_df = file_trees.read_tree(spark, tmp_path.as_uri(), "*.json")
    # Each level has three entries. The first level is scanned for directories, and both for files.
    assert rows_read.value == 3 + 6
    assert files_df.count() == 4


def test_partition_count_accounts_for_files_at_all_depths(spark, tmp_path, monkeypatch):
    write_files(tmp_path, {f"{'1/' * (n % 2)}{n}.json": "{}" for n in range(12)})
    monkeypatch.setattr(file_trees, "PATHS_PER_TASK", 2)
    assert (
        file_trees._list_tree(spark, tmp_path.as_uri(), "*").rdd.getNumPartitions() == 6
    )
    monkeypatch.setattr(file_trees, "BYTES_PER_TASK", 3)
    assert (
        file_trees._list_tree(spark, tmp_path.as_uri(), "*").rdd.getNumPartitions() == 8
    )
