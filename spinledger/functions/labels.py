"""String columns derived from a play or batch: credits, duration, key, file name and path."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    translate,
)

from spinledger.functions.instants import PACIFIC, format_local_timestamp


def artist_credit(names: Column | str) -> Column:
    """Join the non-null artist names in order, separated by a comma and a space."""
    return array_join(names, ", ")


def track_duration(duration_ms: str) -> Column:
    """Format a duration as truncated ``minutes:seconds`` (no hours); null if null or negative."""
    minutes = f"{duration_ms} div 60000"
    seconds = f"{duration_ms} div 1000 % 60"
    formatted = f"concat(string({minutes}), ':', lpad(string({seconds}), 2, '0'))"
    return expr(f"if({duration_ms} >= 0, {formatted}, NULL)")


def play_key(track_id: Column | str, raw_played_at: Column | str) -> Column:
    """Build a play's ``unique_id``: its track id plus its raw timestamp without punctuation.

    The key depends on the timestamp format, so ``...45Z`` and ``...45.000Z`` give different keys.
    """
    return concat(track_id, regexp_replace(raw_played_at, r"\W+", ""))


def extract_key_day(unique_id: Column | str) -> Column:
    """Extract ``YYYYMMDD`` from a play key, or an empty string if the key has another format."""
    return regexp_extract(unique_id, r"(\d{8})T\d+Z?\z", 1)


def batch_file_name(latest_played_at: Column | str, zone: str = PACIFIC) -> Column:
    """Build ``tracks_YYYY-MM-DD_hh-mm.csv`` from the local time of a batch's latest play."""
    minute = substring(
        format_local_timestamp(latest_played_at, zone), 1, len("YYYY-MM-DD hh:mm")
    )
    return concat(lit("tracks_"), translate(minute, " :", "_-"), lit(".csv"))


def landing_folder(file_name: Column | str) -> Column:
    """Build ``YYYY/MM/DD`` from the first date pattern in a file name; null if there is none."""
    return translate(regexp_substr(file_name, lit(r"\d{4}-\d{2}-\d{2}")), "-", "/")


def landing_path(file_name: Column | str) -> Column:
    """Prefix a file name with its date folder; null if the name contains no date."""
    return concat(landing_folder(file_name), lit("/"), file_name)
