"""A made-up dataset that is dense in ties, boundaries, repeats and deliberately broken values."""

import json
from datetime import timedelta, timezone
from math import inf, nan
from random import Random

from spinledger.schemas import CONTINUOUS_FEATURES, HISTORY_COLUMNS
from tests.builders import (
    make_feature_response,
    timestamp_at,
    format_csv,
    item,
    make_play,
    poll,
    format_timestamp,
    make_staged_file,
)

TRACK_IDS = ["", "T", "t", "é", "～", "🎵", *[f"t{number}" for number in range(58)]]
TITLES = [
    "Café",
    "café ",
    "null",
    "NaN",
    "0070",
    'a, "b"\r\nc\\',
    "\t",
    "#1",
    " ",
    "x" * 3000,
]
ARTISTS = [
    "Ana",
    "ana",
    "Bö, Jr.",
    "",
    "～",
    "🎵",
    "Cy",
    "Di",
    "Ed",
    "Flo",
    "Gus",
    "Hal",
]
TIME_ZONES = [
    "Asia/Kathmandu",
    "Europe/London",
    "PST",
    "+02:00",
    "asia/tokyo",
    "",
    None,
    "UTC",
]
SCHEMA_MISMATCHES = [
    {"id": 5},
    {"artists": "Ana"},
    {"artists": [3, {"name": "Cy"}]},
    {"duration_ms": "9"},
]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    "<html>",
    "{}",
    '{"items": [',
    '{"items": 5}',
    '{"items": []} and more',
    '{"error": null, "items": []}',
    '{"error": "busy"}',
    '{"error": {"status": 429}}',
    json.dumps({"error": {"status": "429"}, "items": [item("t1", 9000)]}),
    json.dumps([{"items": [item("t1", 9000)]}]),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    random = Random(seed)
    return {
        "play_history": _add_duplicates(random, _random_history_rows(random, 900)),
        "play_responses": _add_duplicates(
            random, [_random_play_response(random, batch) for batch in range(150)]
        ),
        "feature_responses": _add_duplicates(
            random, [_random_feature_response(random, n) for n in range(150)]
        ),
        "track_features": _add_duplicates(random, _random_track_features(random)),
        "staged_files": [_random_staged_file(random, number) for number in range(60)],
        "listeners": [
            {"user_id": user + 1, "time_zone": zone}
            for user, zone in enumerate(TIME_ZONES)
        ],
    }


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    repeated = (
        rows + random.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    )
    return random.sample(repeated, len(repeated))


def _random_track_id(random: Random) -> str:
    return random.choice(TRACK_IDS[: random.choice([1, 8, 20, len(TRACK_IDS)])])


def _random_user_id(random: Random) -> int:
    return random.choice([0, 0, 0, *range(8)])


def _random_minutes(random: Random) -> float:
    """Mostly whole half hours, so that many gaps are exactly 30 minutes or just beside that."""
    day = random.choice([-40, -9, -1, 0, 1, 1, 1, 2])
    return (
        day * 1440
        + random.randrange(20) * 30
        + random.choice([0, 0, 0, 1, 1 / 60_000, -1e-5])
    )


def _random_audio_features(random: Random, odd_values=(nan, inf, -inf)) -> dict:
    if random.random() < 0.2:
        return {}
    special = [None, 0.0, 1.0, 0.3, 0.0005, 0.5, -0.1, 1.004, 5e-07, *odd_values]
    return {
        name: random.choice(special) if random.random() < 0.2 else random.random()
        for name in CONTINUOUS_FEATURES
    } | {
        "key": random.choice([None, -1, 0, 11, 12]),
        "mode": random.choice([None, 0, 1, 2]),
    }


def _random_history_rows(
    random: Random, count: int, odd_values=(nan, inf, -inf)
) -> list[dict]:
    rows = {}
    for _ in range(count):
        minutes = _random_minutes(random)
        row = make_play(
            _random_user_id(random),
            _random_track_id(random),
            minutes,
            track_name=random.choice(TITLES),
            artists=random.choice(ARTISTS[:4]),
            duration_ms=random.choice(
                [None, 0, -5, 120_000, 120_001, 3_600_000, 3_600_001]
            ),
            track_url=random.choice([None, "", "https://music.example/x"]),
            upload_timestamp=timestamp_at(
                minutes // 60 * 60 + random.choice([60, 60, 0, 3000])
            ),
            **_random_audio_features(random, odd_values),
        )
        rows[row["user_id"], row["unique_id"], row["upload_timestamp"]] = row
    return list(rows.values())


def _random_play_item(random: Random):
    instant = timestamp_at(_random_minutes(random) + random.choice([0, 1440, 2880]))
    west = timezone(timedelta(hours=-8))
    east = timezone(timedelta(hours=8))
    spellings = [format_timestamp(instant)] * 6 + [
        instant.isoformat(),
        instant.replace(tzinfo=west).isoformat(),
        instant.replace(tzinfo=east).isoformat(),
        random.choice(
            ["2024-02-30T00:00:00Z", "2024-11-05", "", "2024-08-02T00:00:00.010999Z"]
        ),
    ]
    names = random.choices(
        [*ARTISTS, None, 7], k=random.choice([0] + [1] * 60 + [2, 3])
    )
    fields = {
        "name": random.choice([*TITLES, "", None]),
        "artists": [{"name": name} for name in names],
        "duration_ms": random.choice([None, -1, 999, 59_999, 3_600_000]),
    }
    entry = item(_random_track_id(random), random.choice(spellings), **fields)
    entry["track"] |= random.choice(SCHEMA_MISMATCHES + [{}] * 60)
    return random.choice([None, 5, {"track": None}, {"track": [1]}] + [entry] * 80)


def _random_play_response(random: Random, batch: int) -> dict:
    items = [
        _random_play_item(random) for _ in range(random.choice([0, 1, 3, 3, 8, 8, 55]))
    ]
    body = random.choice(MALFORMED_BODIES) if random.random() < 0.4 else items
    return poll(batch, _random_user_id(random), _poll_minutes(batch), body)


def _poll_minutes(batch: int) -> int:
    return 4315 + batch * 7 % 30 * 120


def _random_feature_response(random: Random, number: int) -> dict:
    batch = random.randrange(150)
    entries = [
        {"id": _random_track_id(random), **_random_audio_features(random, ())}
        for _ in range(6)
    ] + [None, {}]
    minutes = _poll_minutes(batch) + random.choice([-1e-5, 0, 6, 10, 10 + 1e-5])
    return make_feature_response(
        number, random.choice([batch] * 9 + [None]), minutes, random.sample(entries, 6)
    )


def _random_track_features(random: Random) -> list[dict]:
    moments = {
        (_random_track_id(random), _poll_minutes(random.randrange(30)))
        for _ in range(150)
    }
    return [
        {
            "track_id": track,
            "fetched_at": timestamp_at(minutes),
            **_random_audio_features(random),
        }
        for track, minutes in sorted(moments)
    ]


def _random_staged_file(random: Random, number: int) -> dict:
    rows = _random_history_rows(random, random.randrange(8), ())
    filled = [row for row in rows if row["track_id"] and row["artists"]]
    sound = format_csv(filled)
    content = random.choice(
        [sound] * 6
        + [
            "",
            "\n" + sound + "\r\n\n",
            sound.rstrip(),
            sound + 't1,"open',
            sound + "t1,a,b\n",
        ]
        + [format_csv(rows), format_csv([row | {"key": 5.5} for row in filled])]
        + [
            format_csv(filled, names)
            for names in (HISTORY_COLUMNS[::-1], HISTORY_COLUMNS[:9])
        ]
        + [format_csv(filled, ["index", *HISTORY_COLUMNS, "artists"])]
    )
    names = ["tracks_2024-11-03_01-30.csv"] * 6 + [
        "x2024-13-45 2024-01-01.csv",
        "latest.csv",
        "2024-11-03.CSV",
    ]
    written = timestamp_at(16 * 1440 + random.choice([-1, 0, 1e-5, 99_999]))
    return make_staged_file(
        number,
        content,
        random.choice(names),
        user_id=_random_user_id(random),
        written_at=written,
    )
