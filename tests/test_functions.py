"""Tests for column expressions. The malformed JSON and CSV inputs are synthetic."""

import csv
import io
from datetime import date, datetime, timezone
from random import Random

from pyspark.sql.functions import col, date_from_unix_date, lit, transform
from pyspark.sql.types import ArrayType

from spinledger.functions import csv_text, days, instants, labels
from spinledger.functions.json_values import parse_document
from spinledger.functions.unicode_text import canonicalize_text, fold_text
from spinledger.schemas import REAL, TEXT, WHOLE, struct_of
from tests.builders import columns


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def assert_expression_results(spark, expression, cases: dict):
    """Assert that an expression over column ``value`` maps each input to its expected output."""
    actual = columns(spark, value=list(cases)).select("value", expression).toArrow()
    assert dict(zip(actual[0].to_pylist(), actual[1].to_pylist())) == cases


def test_parses_only_complete_valid_timestamps(spark):
    valid_cases = {
        "2024-08-16T06:59:59Z": utc_datetime(2024, 8, 16, 6, 59, 59),
        "2024-08-16T06:59:59.1Z": utc_datetime(2024, 8, 16, 6, 59, 59, 100_000),
        "2024-02-29T23:00:00.000001-08:00": utc_datetime(2024, 3, 1, 7, 0, 0, 1),
        "2024-08-16T00:00:00+23:59": utc_datetime(2024, 8, 15, 0, 1),
        "2024-08-16T00:00:00.5-19:30": utc_datetime(2024, 8, 16, 19, 30, 0, 500_000),
    }
    invalid_inputs = [
        None,
        "",
        "2024-08-16",
        "2024-08-16T06:59:59",
        "2024-08-16 06:59:59Z",
        "2024-08-16T06:59:59Z\n",
        "2024-08-16T24:00:00Z",
        "2024-08-16T06:59:60Z",
        "2024-08-16T06:59:59.1234567Z",
        "2023-02-29T00:00:00Z",
        "2023-02-29T00:00:00+20:00",
        "2024-08-16T06:59:59+24:00",
    ]
    assert_expression_results(
        spark,
        instants.parse_timestamp("value"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_local_dates_follow_daylight_saving(spark):
    cases = {
        utc_datetime(2024, 11, 3, 6, 59, 59, 999_999): date(2024, 11, 2),
        utc_datetime(2024, 11, 3, 7): date(2024, 11, 3),
        utc_datetime(2024, 11, 4, 7, 59): date(2024, 11, 3),
        utc_datetime(1970, 1, 1, 7, 59, 59, 999_999): date(1969, 12, 31),
    }
    assert_expression_results(spark, instants.local_date("value"), cases)


def test_format_day_matches_spark_partition_format(spark):
    epoch_days = [-720_000, -719_163, -719_162, -1, 0, 20_029, 2_932_896, 2_932_897]
    formatted_date = date_from_unix_date(col("value").cast("int")).cast("string")
    assert_expression_results(
        spark, formatted_date, {day: days.format_day(day) for day in epoch_days}
    )


def test_durations_are_truncated_and_have_no_hours(spark):
    cases = {
        0: "0:00",
        999: "0:00",
        59_999: "0:59",
        3_600_000: "60:00",
        -1: None,
        None: None,
    }
    assert_expression_results(spark, labels.track_duration("value"), cases)


def test_play_keys_depend_on_timestamp_format(spark):
    cases = {
        "2024-08-16T06:59:45Z": "t120240816T065945Z",
        "2024-08-16T06:59:45.000Z": "t120240816T065945000Z",
        "2024-08-16T06:59:45-08:00": "t120240816T0659450800",
    }
    key = labels.play_key(lit("t1"), "value")
    assert_expression_results(spark, key, cases)
    assert_expression_results(
        spark, labels.extract_key_day(key), dict.fromkeys(cases, "20240816")
    )


def test_repeated_dst_hour_maps_to_same_landing_path(spark):
    path = "2024/11/03/tracks_2024-11-03_01-30.csv"
    cases = {
        utc_datetime(2024, 11, 3, 8, 30, 59): path,
        utc_datetime(2024, 11, 3, 9, 30): path,
    }
    assert_expression_results(
        spark, labels.landing_path(labels.batch_file_name("value")), cases
    )


def test_landing_folder_uses_first_date_in_file_name(spark):
    cases = {
        "a2024-13-45 2020-01-01.csv": "2024/13/45",
        "latest.csv": None,
        "٢٠٢٤-٠١-٠١.csv": None,
    }
    assert_expression_results(spark, labels.landing_folder("value"), cases)


def test_unicode_normalization(spark):
    assert_expression_results(
        spark, canonicalize_text("value"), {" CAFÉ ": "café", "\tẞ": "\tß", None: None}
    )
    assert_expression_results(spark, fold_text("value"), {"Ｃafé ß": "cafe ss", "": ""})


def test_json_type_mismatch_nulls_only_affected_value(spark):
    def make_record(name=None, count=None, levels=None):
        return {"name": name, "count": count, "levels": levels}

    cases = {
        ' {"name": "\\u00e9", "count": 2, "levels": [1, 2e-3], "x":0}\n': make_record(
            "é", 2, [1, 0.002]
        ),
        '{"name": 5, "count": 2}': make_record(count=2),
        '{"n\\u0061me": {"a": 1}, "count": 2}': make_record(count=2),
        '{"name": "a", "count": "2"}': make_record("a"),
        '{"name": "a", "count": 2.5}': make_record("a"),
        '{"name": "a", "count": 99999999999999999999}': make_record("a"),
        '{"levels": [1, "NaN", true, {}, 2], "name": "a"}': make_record(
            "a", None, [1, *[None] * 3, 2]
        ),
        '{"name": "a", "name": "b", "fault": "none"}': make_record("b"),
        "{}": make_record(),
    }
    invalid_inputs = [
        None,
        "",
        "5",
        "null",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'count': 1}",
    ]
    schema = struct_of(name=TEXT, count=WHOLE, levels=ArrayType(REAL))
    assert_expression_results(
        spark, parse_document("value", schema), cases | dict.fromkeys(invalid_inputs)
    )


def test_csv_parser_round_trips_stdlib_writer_output(spark):
    rng, cases = Random(0), {}
    for _ in range(300):
        records = [
            ["".join(rng.choices('a,"\n\r\\ é', k=rng.randrange(5))) for _ in range(3)]
            for _ in range(rng.randrange(4))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\n"])
        ).writerows(records)
        cases[buffer.getvalue()] = records
    assert_expression_results(
        spark, transform(csv_text.split_records("value"), csv_text.fields), cases
    )


def test_csv_parser_handles_stray_unclosed_and_many_escaped_quotes(spark):
    cases = {
        '7" single,b\nc,d': [['7" single', "b"], ["c", "d"]],
        'a,b\nc,"open\nd,e\n': [["a", "b"], None],
        '"' + 'a""' * 100_000 + '",b': [['a"' * 100_000, "b"]],
    }
    assert_expression_results(
        spark, transform(csv_text.split_records("value"), csv_text.fields), cases
    )


def test_csv_numeric_casts_require_valid_format_for_type(spark):
    invalid_cases = dict.fromkeys(["", " 5", "5 ", "5d", "NaN", "inf", "0x5", "٥"])
    integer_cases = {"-007": -7, "5.5": None, "+5": None, "9" * 20: None}
    assert_expression_results(
        spark, csv_text.cast_field("value", WHOLE), invalid_cases | integer_cases
    )
    assert_expression_results(
        spark,
        csv_text.cast_field("value", REAL),
        invalid_cases | {"5": 5.0, "-3.3e-06": -3.3e-06},
    )
