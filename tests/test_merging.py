"""Tests for history scans and late-arrival detection when merging plays by key."""

import pytest

from spinledger.queries.ingest import merge_unseen_plays
from spinledger.sources import tallies
from tests.builders import (
    create_track_features_df,
    history,
    item,
    make_play,
    poll,
    create_play_responses_df,
    collect_sorted_rows,
)
from tests.reads import count_history_rows_read


def write_inputs(spark, input_dir, plays: list[dict], batches: list[dict]) -> str:
    history(spark, plays).write.parquet(f"{input_dir}/play_history.parquet")
    create_play_responses_df(spark, batches).write.parquet(
        f"{input_dir}/play_responses.parquet"
    )
    create_track_features_df(spark, {}).write.parquet(
        f"{input_dir}/track_features.parquet"
    )
    return str(input_dir)


@pytest.mark.parametrize("loads_per_fold", [tallies.LOADS_PER_FOLD, 1])
def test_merge_scans_history_once_for_existing_plays(
    spark, warehouse, tmp_path, monkeypatch, loads_per_fold
):
    monkeypatch.setattr(tallies, "LOADS_PER_FOLD", loads_per_fold)
    existing_plays = [
        make_play(1, "a", 10),
        make_play(1, "a", 10),
        make_play(None, "a", 50),
    ]
    first_batch = poll(
        1, 1, 60, [item("a", 10), item("b", 10), item("c", 20), item("d", 30), None]
    )
    batches = [
        first_batch,
        first_batch,
        poll(2, 2, 60, [item("a", 10)]),
        poll(3, None, 60, [item("a", 50)]),
    ]
    input_dir = write_inputs(
        spark, tmp_path, existing_plays, [*batches, poll(4, 1, 60, None)]
    )

    with count_history_rows_read(warehouse) as rows_read:
        merged_df = merge_unseen_plays(spark, input_dir, warehouse.root)
    expected_inserts = [
        (None, "a", False),
        (1, "b", True),
        (1, "c", False),
        (1, "d", False),
        (2, "a", False),
    ]
    assert (
        collect_sorted_rows(merged_df, "user_id", "track_id", "is_late")
        == expected_inserts
    )
    totals = collect_sorted_rows(
        warehouse.history().tallies().track_totals(), "track_id", "times_played"
    )
    assert totals == [("a", 5), ("b", 1), ("c", 1), ("d", 1)]
    # Imported rows are read for aggregation and key matching; a final scan selects the new rows.
    assert rows_read.value == 3 * len(existing_plays) + len(expected_inserts)


def test_no_plays_are_flagged_late_when_history_is_empty(spark, tmp_path):
    input_dir = write_inputs(
        spark, tmp_path, [], [poll(1, 1, 60, [item("a", 0), item("b", 5)])]
    )
    merged_df = merge_unseen_plays(spark, input_dir)
    assert collect_sorted_rows(merged_df, "track_id", "is_late") == [
        ("a", False),
        ("b", False),
    ]
