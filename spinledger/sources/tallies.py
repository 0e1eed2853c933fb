"""Incremental aggregates of the history table, so hourly loads avoid a full scan.

Three kinds of rows are stored: each listener's latest play, each track's play count and first play,
and an index from the date in a play key to the partitions that contain it. Each load appends
partial aggregates, which are merged on read and compacted periodically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when
from pyspark.sql.types import DateType

from spinledger.functions.days import collect_distinct_days
from spinledger.functions.labels import extract_key_day
from spinledger.schemas import INSTANT, TEXT, WHOLE, struct_of
from spinledger.sources.tables import Table

LOADS_PER_FOLD = 24

_GROUP_KEY_SCHEMA = struct_of(
    kind=TEXT, user_id=WHOLE, track_id=TEXT, key_day=TEXT, day=DateType()
)
_SCHEMA = struct_of(
    _GROUP_KEY_SCHEMA, plays=WHOLE, first_played_at=INSTANT, last_played_at=INSTANT
)


class HistoryAggregates(Table):
    """Aggregates for a history table partitioned by ``day_column``."""

    def __init__(self, spark: SparkSession, path: str, day_column: str):
        super().__init__(spark, path, _SCHEMA, ["kind"])
        self._day_column = day_column

    def recount(self, history: DataFrame) -> None:
        """Recompute the aggregates from the full history."""
        self.overwrite(self._totals_of(history))
        self.write_note("loads", "")

    def count_in(self, new_plays: DataFrame) -> None:
        """Add one load to the aggregates, compacting every ``LOADS_PER_FOLD`` loads."""
        loads_since_compaction = (
            int(self.read_note("loads") or 0) + 1
        ) % LOADS_PER_FOLD
        if loads_since_compaction:
            self.append(self._totals_of(new_plays))
        else:
            self.rewrite(
                _merge_aggregates(
                    self.read().unionByName(self._totals_of(new_plays)),
                    *_GROUP_KEY_SCHEMA.names
                )
            )
        self.write_note("loads", str(loads_since_compaction))

    def latest_plays(self) -> DataFrame:
        """Return ``user_id`` and ``played_at`` rows that include each listener's latest play."""
        listeners = self.read_partitions([("listener",)])
        return listeners.select("user_id", col("last_played_at").alias("played_at"))

    def track_totals(self) -> DataFrame:
        """Return ``times_played`` and ``first_played_at`` for each ``track_id``."""
        tracks = _merge_aggregates(self.read_partitions([("track",)]), "track_id")
        return tracks.select(
            "track_id", col("plays").alias("times_played"), "first_played_at"
        )

    def track_counts(self) -> DataFrame:
        """Like ``track_totals``, but also include each track's ``last_played_at``."""
        tracks = _merge_aggregates(self.read_partitions([("track",)]), "track_id")
        return tracks.withColumnRenamed("plays", "times_played")

    def days_with_keys_like(self, plays: DataFrame) -> list[int]:
        """Return the day partitions that may contain a ``unique_id`` from ``plays``."""
        key_days = plays.select(
            extract_key_day("unique_id").alias("key_day")
        ).distinct()
        index_matches = self.read_partitions([("key",)]).join(
            key_days, "key_day", "left_semi"
        )
        return collect_distinct_days(index_matches, "day")

    def _totals_of(self, plays: DataFrame) -> DataFrame:
        keyed_plays = plays.withColumns(
            {"key_day": extract_key_day("unique_id"), "day": col(self._day_column)}
        )
        grouping_sets = [["user_id"], ["track_id"], ["key_day", "day"]]
        kind = when(grouping("user_id") == 0, "listener").when(
            grouping("day") == 0, "key"
        )
        return keyed_plays.groupingSets(
            grouping_sets, *_GROUP_KEY_SCHEMA.names[1:]
        ).agg(
            kind.otherwise("track").alias("kind"),
            count("*").alias("plays"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )


def _merge_aggregates(partial_aggregates: DataFrame, *keys: str) -> DataFrame:
    agg_funcs = {"plays": F.sum, "first_played_at": F.min, "last_played_at": F.max}
    return partial_aggregates.groupBy(*keys).agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )
