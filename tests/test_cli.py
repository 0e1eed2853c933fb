"""Tests for the command-line interface."""

import pytest

from spinledger.cli import main
from tests.builders import (
    create_track_features_df,
    create_staged_files_df,
    item,
    poll,
    create_play_responses_df,
    collect_sorted_rows,
    make_staged_file,
)


def test_run_passes_options_and_writes_result(spark, tmp_path, warehouse):
    create_staged_files_df(spark, [make_staged_file(1, "x")]).write.parquet(
        f"{tmp_path}/staged_files.parquet"
    )
    path_args = ["--data-dir", str(tmp_path), "--warehouse-dir", warehouse.root]
    options = [
        "--as-of",
        "2024-11-04",
        "--max-age-days",
        "1",
        "--output",
        f"{tmp_path}/result",
    ]
    main(["run", "landing_retention", *path_args, *options], spark)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        ("2024/11/02", 0, 0, 1, 1)
    ]
    assert warehouse.read("expired_files").count() == 1


def test_follow_ingests_available_files(spark, tmp_path, warehouse):
    responses_df = create_play_responses_df(spark, [poll(1, 1, 0, [item("a", 0)])])
    responses_df.write.parquet(f"{tmp_path}/play_responses.parquet")
    create_track_features_df(spark, {"a": [0.5]}).write.parquet(
        f"{tmp_path}/track_features.parquet"
    )
    path_args = ["--data-dir", str(tmp_path), "--warehouse-dir", warehouse.root]
    main(["follow", "ingest_history", *path_args], spark)
    assert collect_sorted_rows(
        warehouse.read("history"), "track_id", "danceability"
    ) == [("a", 0.5)]


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "Extract, enrich, land and load" in capsys.readouterr().out
