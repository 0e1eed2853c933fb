"""Test data builders. All listeners, tracks and responses are synthetic."""

import csv
import io
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from spinledger import schemas

BASE_TIMESTAMP = datetime(2024, 11, 2, tzinfo=timezone.utc)


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight UTC on the day before Pacific DST ends."""
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def make_play(user: int, track: str, minutes: float, **overrides) -> dict:
    """Build a play history row."""
    row = {
        "track_id": track,
        "track_name": f"Title {track}",
        "artists": "Ana",
        "played_at": timestamp_at(minutes),
        "duration_ms": 200_000,
        "upload_timestamp": timestamp_at(minutes // 60 * 60 + 60),
        "unique_id": track
        + "".join(filter(str.isalnum, format_timestamp(timestamp_at(minutes)))),
        "user_id": user,
    }
    return row | overrides


def item(track: str, when: float | str, **overrides) -> dict:
    """Build a play response item. ``when`` is a minute offset or a raw timestamp string."""
    fields = {"id": track, "name": f"Title {track}", "artists": [{"name": "Ana"}]}
    played_at = when if isinstance(when, str) else format_timestamp(timestamp_at(when))
    return {"played_at": played_at, "track": fields | overrides}


def poll(batch_id: int, user_id: int, minutes: float, body: list | str | None) -> dict:
    """Build a play response from a list of items or a raw body."""
    text = json.dumps({"items": body}) if isinstance(body, list) else body
    return {
        "batch_id": batch_id,
        "user_id": user_id,
        "fetched_at": timestamp_at(minutes),
        "body": text,
    }


def make_feature_response(
    response_id: int, batch_id: int | None, minutes: float, entries: list
) -> dict:
    """Build an audio features response."""
    body = json.dumps({"audio_features": entries})
    return {
        "response_id": response_id,
        "batch_id": batch_id,
        "fetched_at": timestamp_at(minutes),
        "body": body,
    }


def format_csv(rows: list[dict], columns=schemas.HISTORY_COLUMNS) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_staged_file(
    file: int, content: list | str, name="tracks_2024-11-02_00-00.csv", **overrides
) -> dict:
    """Build a staged file from history rows or raw content, for listener 1 by default."""
    text = format_csv(content) if isinstance(content, list) else content
    row = {"file_id": file, "user_id": 1, "file_name": name, "content": text}
    return row | {"written_at": timestamp_at(file)} | overrides


def table(rows: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark, rows: list[dict], schema) -> DataFrame:
    return spark.createDataFrame(table(rows, schema), schema)


def history(spark, rows: list[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.PLAY_HISTORY)


def create_play_responses_df(spark, rows: list[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.PLAY_RESPONSES)


def create_feature_responses_df(spark, rows: list[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.FEATURE_RESPONSES)


def create_staged_files_df(spark, rows: list[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.STAGED_FILES)


def create_track_features_df(spark, vectors_by_track: dict) -> DataFrame:
    """Create a track features DataFrame from each track's seven unit-interval feature values."""
    rows = [
        {
            "track_id": track_id,
            "fetched_at": BASE_TIMESTAMP,
            **dict(zip(schemas.UNIT_INTERVAL_FEATURES, vector)),
        }
        for track_id, vector in vectors_by_track.items()
    ]
    return create_df(spark, rows, schemas.TRACK_FEATURES)


def columns(spark, **values) -> DataFrame:
    """Create a DataFrame from a list of values per column."""
    return spark.createDataFrame(pa.table(values))


def collect_sorted_rows(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with UTC timestamps and nulls first."""
    arrow_table = df.select(*column_names or df.columns).toArrow()
    rows = zip(*[column.to_pylist() for column in arrow_table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))
