"""Results worked out by hand for ties and boundaries. The broken responses here are made up."""

import json
from datetime import date

from spinledger.plans import catalogue, charts, cursors, drift, features, habits
from spinledger.plans import polls as poll_plans
from spinledger.plans.cursors import DEFAULT_CURSOR_MS
from spinledger.schemas import TRACK_FEATURES
from tests.builders import (
    make_feature_response,
    create_feature_responses_df,
    timestamp_at,
    columns,
    create_df,
    history,
    item,
    make_play,
    poll,
    create_play_responses_df,
    collect_sorted_rows,
)

DAY, WEEK = 1440, 7 * 1440
# Midnight at the start of Monday, 4 November 2024, on Pacific clocks.
MONDAY_OFFSET_MINUTES = 2 * DAY + 8 * 60
RATE_LIMIT_BODY = '{"error": {"status": 429}}'


def epoch_ms_at(minutes: float) -> int:
    return int(timestamp_at(minutes).timestamp() * 1000)


def test_the_status_of_a_body_does_not_depend_on_what_its_values_look_like(spark):
    def items(title: str) -> str:
        return json.dumps([item("a", 0, name=title)])

    cases = {
        f'{{"x":1,"x":2,"items":{items(t)}}}': ("ok", 1, None)
        for t in ("A", "1999", "[x]")
    }
    cases |= {
        '{"error":{"status":1,"status":503,"m":"\\"q\\\\"}}': ("error", 0, 503),
        '{"error":"{\\"status\\":500}"}': ("error", 0, None),
        '{"error":{"status":"500"}}': ("error", 0, None),
        '{"error":false,"items":[{}]}': ("error", 0, None),
        '{"error":1,"error":null,"items":[5,null,"x",[]]}': ("ok", 4, None),
        '{"items":[{}],"items":{"a":1}}': ("empty", 0, None),
        '{"items":"[{}]"}': ("empty", 0, None),
    }
    trailers = [",null]} junk", ',"end"]', '],"x":[1', ',"', "]}"]
    cases |= {
        f'{{"items":{items("A")}}}{rest}': ("malformed", 0, None) for rest in trailers
    }
    responses = create_play_responses_df(
        spark, [poll(n, 1, 0, body) for n, body in enumerate(cases)]
    )
    found = poll_plans.response_status(responses)
    assert dict(zip(cases, (row[2:] for row in collect_sorted_rows(found)))) == cases


def test_drift_lists_every_value_at_any_depth(spark):
    deep = '{"d":' + "[" * 8 + "1e400" + "]" * 8 + "}"
    first = poll(
        1, 1, 0, '{"a":{"gone":1},"\\u0061":[1,"1",null,{"":true},2.5],"error":null}'
    )
    failed = [poll(3, 1, 5, RATE_LIMIT_BODY), poll(4, 1, 5, "[1]")]
    responses = create_play_responses_df(
        spark, [first, first, poll(2, 1, 9, '{"a":[3]}'), *failed]
    )
    found = drift.field_drift(
        responses,
        create_feature_responses_df(
            spark, [make_feature_response(1, 1, 2, []) | {"body": deep}]
        ),
    )
    nested = [("d" + "[]" * n, "list" if n < 8 else "number") for n in range(9)]
    assert collect_sorted_rows(found) == [
        *(
            ("features", *value, 1, 1, timestamp_at(2), timestamp_at(2))
            for value in nested
        ),
        ("plays", "a", "list", 2, 2, timestamp_at(0), timestamp_at(9)),
        ("plays", "a[]", "null", 1, 1, timestamp_at(0), timestamp_at(0)),
        ("plays", "a[]", "number", 3, 2, timestamp_at(0), timestamp_at(9)),
        ("plays", "a[]", "object", 1, 1, timestamp_at(0), timestamp_at(0)),
        ("plays", "a[]", "text", 1, 1, timestamp_at(0), timestamp_at(0)),
        ("plays", "a[].", "boolean", 1, 1, timestamp_at(0), timestamp_at(0)),
        ("plays", "error", "null", 1, 1, timestamp_at(0), timestamp_at(0)),
    ]


def test_outages_end_with_any_success_and_ties_go_by_batch(spark):
    bodies = {
        1: (0, None),
        2: (60, RATE_LIMIT_BODY),
        3: (60, []),
        4: (60, "<html>"),
        5: (120, RATE_LIMIT_BODY),
    }
    batches = [poll(batch, 1, *fetched) for batch, fetched in bodies.items()] + [
        poll(6, 2, 30, [])
    ]
    assert collect_sorted_rows(
        poll_plans.outages(create_play_responses_df(spark, batches * 2))
    ) == [
        (1, 1, timestamp_at(0), timestamp_at(60), 2, timestamp_at(60)),
        (1, 4, timestamp_at(60), timestamp_at(120), 2, None),
    ]


def test_each_poll_meets_the_cursor_that_the_polls_before_it_left(spark):
    batches = [
        poll(2, 1, 60, [item("a", 10), item("b", 20), item("b", 20), None]),
        poll(3, 1, 60, [item("c", "2024-11-02T00:20:00.0009Z"), item("c", 15)]),
        poll(1, 1, 120, RATE_LIMIT_BODY),
        poll(4, 2, 60, [item("a", 5)]),
    ]
    found = cursors.run_log(
        create_play_responses_df(spark, batches * 2),
        history(spark, [make_play(1, "a", 10)]),
    )
    assert collect_sorted_rows(found) == [
        (1, 1, epoch_ms_at(20), 0, 0, epoch_ms_at(20), "skipped"),
        (2, 1, epoch_ms_at(10), 2, 1, epoch_ms_at(20), "loaded"),
        (3, 1, epoch_ms_at(20), 0, 2, epoch_ms_at(20), "skipped"),
        (4, 2, DEFAULT_CURSOR_MS, 1, 0, epoch_ms_at(5), "loaded"),
    ]


def test_a_page_never_splits_an_instant(spark):
    items = [
        item(track, minutes)
        for track, minutes in zip("abcdef", (10, 11, 12, 12, 12, 13))
    ]
    responses = create_play_responses_df(
        spark, [poll(1, 1, 60, items), poll(2, 1, 120, items)]
    )
    found = cursors.next_page(
        responses, history(spark, [make_play(1, "a", 10)]), page_size=2
    )
    assert collect_sorted_rows(found, "track_id", "place") == [
        ("b", 1),
        ("c", 2),
        ("d", 2),
        ("e", 2),
    ]


def test_full_pages_report_the_time_that_they_may_have_missed(spark):
    pages = [
        [item("a", 15), item("a", 30)],
        [item("a", 30), item("a", 40)],
        [None] * 2,
        [None],
    ]
    responses = create_play_responses_df(
        spark, [poll(n, 1, n * 60, items) for n, items in enumerate(pages, 1)]
    )
    found = cursors.find_full_page_polls(
        responses, history(spark, [make_play(1, "a", 10)]), page_size=2
    )
    assert collect_sorted_rows(found, "batch_id", "uncovered_ms") == [
        (1, 300_000),
        (2, 0),
        (3, None),
    ]


def test_fetched_plays_are_loaded_pending_or_lost(spark):
    items = [
        item("a", "2024-11-01T16:10:00-08:00"),
        item("a", 10),
        item("b", 10),
        item("b", 3),
    ]
    responses = create_play_responses_df(
        spark, [poll(1, 1, 60, [*items, item("c", 11)]), poll(2, 2, 60, items[:1])]
    )
    found = cursors.reconcile(responses, history(spark, [make_play(1, "a", 10)]))
    assert collect_sorted_rows(found) == [
        (1, 4, 1, 1, 2, timestamp_at(3)),
        (2, 1, 0, 1, 0, None),
    ]


def test_a_lookup_counts_from_its_own_instant_on(spark):
    lookups = [
        {"track_id": "a", "fetched_at": timestamp_at(m), "key": k}
        for m, k in [(60, 1), (120, None)]
    ]
    times = 59.999, 60, 119.999, 120
    responses = create_play_responses_df(
        spark, [poll(n, 1, m, [item("a", 0)]) for n, m in enumerate(times)]
    )
    found = features.enrich_as_of(
        responses, create_df(spark, lookups * 2, TRACK_FEATURES)
    )
    expected = [
        (0, None, None),
        (1, timestamp_at(60), 1),
        (2, timestamp_at(60), 1),
        (3, timestamp_at(120), None),
    ]
    assert collect_sorted_rows(found, "batch_id", "features_at", "key") == expected


def test_fetch_health_is_counted_by_utc_day(spark):
    failed = [
        make_feature_response(n, 1, 0, []) | {"body": body}
        for n, body in enumerate([RATE_LIMIT_BODY, "{", None])
    ]
    requests = [
        *failed,
        make_feature_response(8, 1, -0.001, [{"id": "a"}, None, {}]),
        make_feature_response(9, 1, 0, []),
    ]
    assert collect_sorted_rows(
        features.fetch_health(create_feature_responses_df(spark, requests * 2))
    ) == [
        (date(2024, 11, 1), 1, 0, 0, 3, 2),
        (date(2024, 11, 2), 4, 1, 2, 0, 0),
    ]


def test_last_weeks_place_can_lie_below_the_chart(spark):
    weeks = {
        MONDAY_OFFSET_MINUTES - 0.001: "aabc",
        MONDAY_OFFSET_MINUTES: "ccd",
        MONDAY_OFFSET_MINUTES + 2 * WEEK: "c",
    }
    plays = [
        make_play(1, track, minutes)
        for minutes, tracks in weeks.items()
        for track in tracks
    ]
    assert collect_sorted_rows(charts.weekly_chart(history(spark, plays), size=2)) == [
        (date(2024, 10, 28), 1, "a", 2, None, 1),
        (date(2024, 10, 28), 2, "b", 1, None, 1),
        (date(2024, 11, 4), 1, "c", 2, 3, 1),
        (date(2024, 11, 4), 2, "d", 1, None, 1),
        (date(2024, 11, 18), 1, "c", 1, None, 2),
    ]


def test_a_track_stays_in_the_all_time_chart_on_days_without_its_plays(spark):
    loads = {DAY - 0.001: "bbbc", DAY: "a", 5 * DAY: "cc"}
    plays = [
        make_play(1, t, 0, upload_timestamp=timestamp_at(m))
        for m, tracks in loads.items()
        for t in tracks
    ]
    found = collect_sorted_rows(
        charts.top_tracks_by_load_day(history(spark, plays), size=2)
    )
    assert [(day.day, *entry) for day, *entry in found] == [
        *[(2, 1, "b", 3), (2, 2, "c", 1)],
        *[(3, 1, "b", 3), (3, 2, "a", 1)],
        *[(7, 1, "b", 3), (7, 2, "c", 3)],
    ]


def test_a_title_that_returns_is_a_new_version(spark):
    seen = [(0, "Old"), (60, "Old"), (120, "Old"), (120, "Renamed"), (180, "Old")]
    plays = [
        make_play(n, "a", 0, upload_timestamp=timestamp_at(m), track_name=t)
        for n, (m, t) in enumerate(seen)
    ]
    assert collect_sorted_rows(
        catalogue.name_versions(history(spark, plays)).drop("track_id", "artists")
    ) == [
        (1, "Old", timestamp_at(0), timestamp_at(120)),
        (2, "Renamed", timestamp_at(120), timestamp_at(180)),
        (3, "Old", timestamp_at(180), None),
    ]


def test_cohorts_start_in_the_pacific_week_of_the_first_play(spark):
    moments = [
        (1, MONDAY_OFFSET_MINUTES - 0.001),
        (1, MONDAY_OFFSET_MINUTES),
        (1, MONDAY_OFFSET_MINUTES + 5),
        (2, 0),
        (3, MONDAY_OFFSET_MINUTES),
    ]
    found = collect_sorted_rows(
        habits.cohorts(history(spark, [make_play(u, "a", m) for u, m in moments]))
    )
    assert found == [
        (date(2024, 10, 28), 0, 2, 2, 1.0),
        (date(2024, 10, 28), 1, 2, 1, 0.5),
        (date(2024, 11, 4), 0, 1, 1, 1.0),
    ]


def test_the_clock_follows_each_listeners_zone(spark):
    zones = ["ROC", "Asia/Kolkata", "PST", None]
    listeners = columns(spark, user_id=range(4), time_zone=zones)
    repeated_hour = [
        make_play(9, "a", DAY + minutes) for minutes in (8 * 60 + 30, 9 * 60 + 30)
    ]
    plays = history(
        spark, [make_play(user, "a", 0) for user in range(4)] + repeated_hour
    )
    clock = habits.listening_clock(plays, listeners)
    found = collect_sorted_rows(clock, "weekday", "hour", "plays", "listeners")
    assert found == [(5, 17, 2, 2), (6, 5, 1, 1), (6, 8, 1, 1), (7, 1, 2, 1)]
