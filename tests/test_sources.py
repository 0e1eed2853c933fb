"""Tests for readers, writers and tables. Corrupt files and interrupted writes are simulated."""

import json
import os
import shutil
from datetime import date
from math import inf, nan
from pathlib import Path
from random import Random

import pytest
from pyarrow import fs
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType

from spinledger.plans import features, plays, staging
from spinledger.schemas import INSTANT, REAL, TEXT, WHOLE, struct_of
from spinledger.session import setting
from spinledger.sources import file_trees, raw_files, scratch
from spinledger.sources.csv_files import read_csv, write_csv
from spinledger.sources.files import Location
from spinledger.sources.history import History
from spinledger.sources.storage import Place, conform_to_schema
from spinledger.sources.tables import Table, IncompleteRewriteError
from tests import builders
from tests.builders import (
    timestamp_at,
    columns,
    list_data_files,
    create_df,
    make_play,
    collect_sorted_rows,
)
from tests.stops import stopping_at

MONDAY = date(2024, 11, 4)
TUESDAY = date(2024, 11, 5)


def to_epoch_days(day: date) -> int:
    return (day - date(1970, 1, 1)).days


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "table"), struct_of(n=WHOLE, day=DateType()), ["day"]
    )
    table.append(columns(spark, n=[1, 2], day=[MONDAY, TUESDAY]))
    return table


def test_conform_to_schema_matches_columns_by_name_and_casts(spark):
    df = columns(spark, extra=[0], b=["5"], a=[1])
    assert collect_sorted_rows(
        conform_to_schema(df, struct_of(a=REAL, b=WHOLE, c=TEXT))
    ) == [(1.0, 5, None)]


def test_table_without_data_files_is_empty(spark, tmp_path, table):
    empty_table = Table(spark, str(tmp_path / "unfilled"), table.schema, ["day"])
    for _ in range(2):
        assert (
            not empty_table.exists()
            and collect_sorted_rows(empty_table.read(), "n", "day") == []
        )
        empty_table.append(table.read().filter("n > 9"))
    assert table.exists()


def test_read_days_returns_only_requested_partitions(table):
    assert table.partitions_of(table.read()) == {("2024-11-04",), ("2024-11-05",)}
    assert collect_sorted_rows(table.read_days([to_epoch_days(TUESDAY), 0])) == [
        (2, TUESDAY)
    ]
    assert collect_sorted_rows(table.read_days([])) == []


def test_named_rewrite_is_idempotent_and_preserves_other_partitions(table):
    for _ in range(2):
        monday_df = table.read_days([to_epoch_days(MONDAY)])
        table.rewrite(monday_df.withColumn("n", col("n") + 10), "add ten")
    assert collect_sorted_rows(table.read()) == [(2, TUESDAY), (11, MONDAY)]
    assert not list_data_files(table.journal.path)


def test_rewrite_can_clear_a_partition(table):
    all_partitions = table.partitions_of(table.read())
    table.rewrite(table.read().withColumn("day", lit(TUESDAY)), clear=all_partitions)
    assert collect_sorted_rows(table.read()) == [(1, TUESDAY), (2, TUESDAY)]


def test_recover_completes_interrupted_rewrite_after_file_loss(table):
    with stopping_at(Table, "_save"):
        table.rewrite(table.read().withColumn("n", col("n") + 10), "add ten")
    shutil.rmtree(f"{table.place.address}/day={MONDAY}")
    with pytest.raises(IncompleteRewriteError):
        table.read()
    table.recover()
    assert collect_sorted_rows(table.read()) == [(11, MONDAY), (12, TUESDAY)]
    assert table.has_applied("add ten")


def test_append_does_not_commit_temporary_files_from_failed_write(spark, table):
    stale_task_path = (
        f"{table.place.address}/_temporary/0/task_0_0001_m_000000/day={MONDAY}"
    )
    columns(spark, n=[99]).write.parquet(stale_task_path)
    table.append(columns(spark, n=[3], day=[MONDAY]))
    assert collect_sorted_rows(table.read(), "n") == [(1,), (2,), (3,)]


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_history_appends_to_daily_partitions_without_deduplicating(
    spark, tmp_path, format
):
    history = History(spark, Place(str(tmp_path / "history"), format))
    batch_df = builders.history(spark, [make_play(1, "a", -1), make_play(1, "b", 0)])
    history.import_plays(batch_df)
    history.add(batch_df, "second")
    file_layout = {
        (path.parent.name, path.suffix)
        for path in list_data_files(tmp_path / "history")
    }
    assert file_layout == {(f"play_day=2024-11-0{day}", f".{format}") for day in (1, 2)}
    assert history.read().count() == 4
    assert collect_sorted_rows(
        history.loaded_by("second"), *batch_df.columns
    ) == collect_sorted_rows(batch_df)
    with pytest.raises(FileExistsError):
        history.import_plays(batch_df)


def test_interrupted_import_must_be_rerun_before_appending(spark, warehouse):
    history = warehouse.history()
    batch_df = builders.history(spark, [make_play(1, "a", 0)])
    with stopping_at(Location, "rename"):
        history.import_plays(batch_df)
    with pytest.raises(IncompleteRewriteError):
        history.add(batch_df, "too early")
    history.import_plays(batch_df)
    assert history.read().count() == 1 and not history.needs_import()


def test_history_rejects_null_in_required_column(spark, warehouse):
    batch_df = builders.history(
        spark, [make_play(1, "a", 0), make_play(1, "b", 0, track_name=None)]
    )
    with pytest.raises(Exception, match="required column track_name"):
        warehouse.history().add(batch_df, "load")
    assert warehouse.read("history").isEmpty()


def test_existing_keys_are_matched_in_any_partition(spark, warehouse):
    incoming_rows = [
        make_play(1, "a", 0),
        make_play(1, "b", 0, unique_id="odd"),
        make_play(2, "a", 0),
    ]
    existing_rows = [
        row | {"played_at": timestamp_at(-90_000)} for row in incoming_rows[:2]
    ]
    warehouse.history().import_plays(builders.history(spark, existing_rows * 2))
    assert collect_sorted_rows(
        warehouse.history().lacking(builders.history(spark, incoming_rows)), "user_id"
    ) == [(2,)]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = Random(0)
    alphabet = "a,\"\n\r\\ \t#'\0﻿ 🎵"
    texts = [None, "", '""', "null", "NaN", "0070", "\\N", "x" * 100_000]
    texts += [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 6))) for _ in range(2000)
    ]
    numbers = [None, nan, inf, -inf, -0.0, 5e-324, 0.1 + 0.2]
    schema = struct_of(first=TEXT, n=WHOLE, real=REAL, time=INSTANT, last=TEXT)
    rows = [
        {
            "first": text,
            "n": n,
            "real": numbers[n % 7],
            "time": timestamp_at(n * 1.0000001),
            "last": text,
        }
        for n, text in enumerate(texts)
    ]
    write_csv(create_df(spark, rows, schema), str(tmp_path / "out"))
    actual_rows = (
        read_csv(spark, str(tmp_path / "out"), schema)
        .orderBy("n")
        .toArrow()
        .to_pylist()
    )
    assert len(actual_rows) == len(rows)
    for row, expected in zip(actual_rows, rows):
        assert row | {"real": repr(row["real"])} == expected | {
            "real": repr(expected["real"])
        }


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,two\n", "a,b\n1\n"])
def test_read_csv_fails_on_invalid_header_or_value(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "bad.csv.tmp").write_text(content)
    schema = struct_of(a=WHOLE, b=WHOLE)
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), schema)) == [(1, 2)]
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="bad.csv"):
        read_csv(spark, str(tmp_path), schema).collect()


def test_raw_files_can_be_used_as_plan_inputs(spark, tmp_path):
    user_dir = tmp_path / "7"
    user_dir.mkdir()
    (user_dir / "tracks_2024-11-02 (é).csv").write_text(
        builders.format_csv([make_play(7, "a", 0)])
    )
    (user_dir / "poll.json").write_text(
        json.dumps({"items": [builders.item("b", 0)]}, indent=2)
    )
    (user_dir / "sound.json").write_text(
        json.dumps({"audio_features": [{"id": "c", "key": 3}]})
    )

    records_df = staging.validate_records(raw_files.read_files(spark, str(tmp_path)))
    assert collect_sorted_rows(
        staging.file_validation_results(records_df).filter("verdict = 'ok'"),
        "user_id",
        "file_name",
    ) == [(7, "tracks_2024-11-02 (é).csv")]
    play_responses_df = raw_files.read_play_documents(spark, str(tmp_path))
    assert collect_sorted_rows(
        plays.flatten_plays(play_responses_df), "user_id", "track_id"
    ) == [(7, "b")]
    feature_responses_df = raw_files.read_feature_documents(spark, str(tmp_path))
    assert collect_sorted_rows(
        features.flatten_features(feature_responses_df), "track_id", "key"
    ) == [("c", 3)]


@pytest.fixture
def raw_tree(tmp_path):
    root = tmp_path / "raw é+%41"
    files = {f"{n % 3}/{n}@{n}@poll.json": f"body {n}".encode() for n in range(30)} | {
        "2024/11/7/a+b %20é#?.json": b"not \xff text",
        "7/empty.json": b"",
        "7/packed.json.gz": b"not packed",
        "7/folder.json/8/deep.json": b"{}",
        "_day=1/7/kept.json": b"{}",
        "7/.hidden.json": b"{}",
        "7/copy.json._COPYING_": b"{}",
        "_temporary/7/unfinished.json": b"{}",
    }
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    (root / "9").mkdir()
    return root


def test_raw_files_are_read_without_a_file_index(spark, raw_tree, monkeypatch):
    monkeypatch.setattr(file_trees, "PATHS_PER_TASK", 4)
    monkeypatch.setattr(file_trees, "ENTRIES_PER_BATCH", 3)
    responses_df = raw_files.read_play_documents(spark, str(raw_tree))
    assert not [path for path in responses_df.inputFiles() if path.endswith(".json")]
    assert responses_df.count() == 34
    numbered_rows = collect_sorted_rows(
        responses_df.filter("batch_id BETWEEN 0 AND 29"), "batch_id", "user_id", "body"
    )
    assert numbered_rows == [(n, n % 3, f"body {n}") for n in range(30)]
    assert raw_files.read_files(spark, str(raw_tree / "9")).isEmpty()


def test_tree_and_fallback_readers_return_same_ids_and_timestamps(
    spark, raw_tree, monkeypatch
):
    (raw_tree / "7" / "gone.json").symlink_to(raw_tree / "nowhere")
    (raw_tree / "7" / os.fsdecode(b"\xff.json")).write_text("{}")
    tree_reader_rows = collect_sorted_rows(raw_files.read_files(spark, f"{raw_tree}/"))
    monkeypatch.setattr(raw_files, "can_read_tree", lambda url, pattern: False)
    assert len(tree_reader_rows) == 35 and tree_reader_rows == collect_sorted_rows(
        raw_files.read_files(spark, str(raw_tree))
    )


def test_can_read_tree_accepts_only_plain_directories_and_simple_globs(spark, raw_tree):
    url = Location(spark, str(raw_tree)).url
    assert file_trees.can_read_tree(url, "*.json")
    assert not file_trees.can_read_tree(url, "*.{csv,json}")
    assert not file_trees.can_read_tree(f"{url}/*", "*")
    assert not file_trees.can_read_tree("unknown://store/raw", "*")


def test_directory_listing_is_consistent_across_filesystems(raw_tree):
    def list_entries(filesystem, directory):
        entries = file_trees._entries(filesystem, directory)
        return sorted(entry[:2] if entry[1] else entry for entry in entries)

    local_fs = fs.LocalFileSystem()
    subtree_fs = fs.SubTreeFileSystem(str(raw_tree), local_fs)
    assert list_entries(subtree_fs, "7") == list_entries(local_fs, f"{raw_tree}/7")


def test_scratch_scope_removes_only_its_own_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.checkpoint(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        assert scratch.checkpoint(spark.range(5)).count() == 5
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_checkpoint_on_cluster_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "some.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        scratch.checkpoint(spark.range(1))


def test_overlapping_config_overrides_restore_original_value(spark):
    first, second = (setting(spark, "spinledger.test", "changed") for _ in range(2))
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get("spinledger.test") == "changed"
    second.__exit__(None, None, None)
    assert spark.conf.get("spinledger.test", None) is None
