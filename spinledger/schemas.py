"""Explicit schemas for all inputs. The library never infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
INSTANT = TimestampType()


def struct_of(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``schemas`` followed by the named ``fields``."""
    base_fields = [field for schema in schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


PLAY = struct_of(
    track_id=TEXT,
    track_name=TEXT,
    artists=TEXT,
    played_at=INSTANT,
    duration_ms=WHOLE,
    track_duration=TEXT,
    track_url=TEXT,
    upload_timestamp=INSTANT,
    unique_id=TEXT,
)
AUDIO_FEATURES = struct_of(
    danceability=REAL,
    energy=REAL,
    key=WHOLE,
    loudness=REAL,
    mode=WHOLE,
    speechiness=REAL,
    acousticness=REAL,
    instrumentalness=REAL,
    liveness=REAL,
    valence=REAL,
    tempo=REAL,
    time_signature=WHOLE,
)

# One record of a CSV load: a play and its track's audio features, in load column order.
HISTORY_RECORD = struct_of(PLAY, AUDIO_FEATURES)

PLAY_COLUMNS = tuple(PLAY.names)
FEATURE_COLUMNS = tuple(AUDIO_FEATURES.names)
HISTORY_COLUMNS = tuple(HISTORY_RECORD.names)
REQUIRED_COLUMNS = (
    "track_id",
    "track_name",
    "artists",
    "played_at",
    "upload_timestamp",
    "unique_id",
)

# The audio features that range from 0 to 1, and the three of them shown in summaries.
UNIT_INTERVAL_FEATURES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)
MOOD_FEATURES = ("danceability", "energy", "valence")
CONTINUOUS_FEATURES = (*UNIT_INTERVAL_FEATURES, "loudness", "tempo")

# One entry of ``items`` in a recent plays response.
PLAY_ITEM = struct_of(
    played_at=TEXT,
    track=struct_of(
        id=TEXT,
        name=TEXT,
        duration_ms=WHOLE,
        artists=ArrayType(struct_of(name=TEXT)),
        external_urls=struct_of(web=TEXT),
    ),
)

# One entry of ``audio_features`` in an audio feature response.
FEATURE_ITEM = struct_of(AUDIO_FEATURES, id=TEXT)

PLAY_HISTORY = struct_of(HISTORY_RECORD, user_id=WHOLE)
PLAY_RESPONSES = struct_of(batch_id=WHOLE, user_id=WHOLE, fetched_at=INSTANT, body=TEXT)
FEATURE_RESPONSES = struct_of(
    response_id=WHOLE, batch_id=WHOLE, fetched_at=INSTANT, body=TEXT
)
TRACK_FEATURES = struct_of(struct_of(track_id=TEXT, fetched_at=INSTANT), AUDIO_FEATURES)
STAGED_FILES = struct_of(
    file_id=WHOLE, user_id=WHOLE, file_name=TEXT, written_at=INSTANT, content=TEXT
)
LISTENERS = struct_of(user_id=WHOLE, time_zone=TEXT, connected_at=INSTANT)
HELD_PLAYS = struct_of(
    user_id=WHOLE, track_id=TEXT, played_at=INSTANT, duration_ms=WHOLE, time_zone=TEXT
)
CATALOGUE_TRACKS = struct_of(
    struct_of(
        release_id=WHOLE,
        track_id=TEXT,
        track_name=TEXT,
        artists=TEXT,
        duration_ms=WHOLE,
    ),
    AUDIO_FEATURES,
)
