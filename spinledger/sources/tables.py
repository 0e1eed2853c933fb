"""Tables that support idempotent writes. Each table assumes a single writer."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spinledger.functions.days import format_day
from spinledger.sources.files import Location, UniqueFolder
from spinledger.sources.storage import (
    CatalogLocation,
    PathLocation,
    Partition,
    Place,
    conform_to_schema,
    empty_dataframe,
)

_SOURCE_REVISION_PROPERTY = "source_revision"


class IncompleteRewriteError(RuntimeError):
    """Raised when a table has an unfinished rewrite, so its files may be incomplete."""


def day_partitions(days: Iterable[int]) -> list[Partition]:
    return [(format_day(day),) for day in sorted(set(days))]


class Table:
    """A path-based or catalog table with a declared schema and optional partitioning.

    Table properties and pending rewrites are stored in the ``journal`` directory, which defaults
    to a sibling of the data directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        place: Place | str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        journal_path: str | None = None,
    ):
        self.spark = spark
        self.place = Place.of(place)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        if self.place.in_catalog and not journal_path:
            raise ValueError(
                f"The catalog table {self.place.address} needs a journal folder."
            )
        self.journal = Location(
            spark, journal_path or f"{self.place.address.rstrip('/')}.journal"
        )
        storage_cls = CatalogLocation if self.place.in_catalog else PathLocation
        self._storage = storage_cls(spark, self.place, schema, self.partition_by)

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._storage.exists()

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table was never written."""
        self._require_settled()
        return self._storage.load()

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        self._require_settled()
        return self._storage.load(sorted(set(partitions)))

    def read_days(self, days: Iterable[int]) -> DataFrame:
        """Read the given days from a date-partitioned table."""
        return self.read_partitions(day_partitions(days))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partitions in ``df``, collecting only one row per partition."""
        partition_columns = [col(name).cast("string") for name in self.partition_by]
        return set(map(tuple, df.select(*partition_columns).distinct().collect()))

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating against existing data."""
        self._require_settled()
        self._save(df)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not in the table, scanning only the affected partitions.

        Both sides must be unique by ``keys``, and equal keys must map to the same partition.
        """
        if self.exists():
            partitions = self.partitions_of(df) if self.partition_by else None
            existing_df = (
                self.read() if partitions is None else self.read_partitions(partitions)
            )
            df = df.join(existing_df, list(keys), "left_anti")
        self.append(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table. ``df`` must not be derived from this table."""
        self._require_settled()
        self._save(df, "static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Like ``overwrite``, but replace only the partitions present in ``df``."""
        self._require_settled()
        self._save(df, "dynamic")

    def rewrite(
        self, df: DataFrame, change: str | None = None, clear: Iterable[Partition] = ()
    ) -> None:
        """Overwrite the table, or the partitions in ``df``, with rows derived from the table.

        Rows are staged in the journal before any table file is modified, so ``recover`` can
        complete an interrupted rewrite. ``change`` is an optional idempotency key: a rewrite with
        that key is applied only once. Partitions in ``clear`` are truncated if ``df`` has no rows
        for them.
        """
        self._require_settled()
        if change and self.has_applied(change):
            return
        entry = UniqueFolder(self.spark, (self.journal / "entries").path, "rewrite")
        try:
            conform_to_schema(df, self.schema).write.parquet((entry / "rows").path)
        except Exception:
            entry.remove()
            raise
        (entry / "intent.json").write_text(
            json.dumps({"change": change, "clear": list(clear)})
        )
        (entry / "ready").write_text()
        self._publish(entry)
        entry.remove()

    def remove_rows(
        self, condition: Column, before_delete: Callable[[], None] = lambda: None
    ) -> None:
        """Delete rows that match a condition, rewriting only the affected partitions.

        If any rows match, ``before_delete`` is called before the table is modified.
        """
        existing_df = self.read()
        keep_condition = ~condition.eqNullSafe(True)
        if not self.partition_by:
            if not existing_df.filter(condition).isEmpty():
                before_delete()
                self.rewrite(existing_df.filter(keep_condition))
        elif affected_partitions := self.partitions_of(existing_df.filter(condition)):
            before_delete()
            self.rewrite(
                self.read_partitions(affected_partitions).filter(keep_condition),
                clear=affected_partitions,
            )

    def recover(self) -> None:
        """Complete any interrupted rewrite. The writer calls this before reading the table."""
        for entry in self._pending():
            self._publish(entry)

    def blank_journal(self) -> None:
        """Truncate the staged data that interrupted rewrites left in the journal."""
        self._require_settled()
        for entry in self._entries():
            if not (entry / "blanked").exists():
                empty_dataframe(self.spark, self.schema).write.parquet(
                    (entry / "rows").path, "overwrite"
                )
                (entry / "blanked").write_text()

    def has_applied(self, change: str) -> bool:
        """Return whether the rewrite with this idempotency key has been applied."""
        return (self.journal / "applied" / change).exists()

    def write_note(self, name: str, value: str) -> None:
        """Store a table property in the journal."""
        (self.journal / name).write_text(value)

    def read_note(self, name: str) -> str:
        """Return a table property from the journal, or an empty string if it is unset."""
        property_file = self.journal / name
        return property_file.read_text() if property_file.exists() else ""

    def mark_derived_from(self, revision: str) -> None:
        """Record the source revision that this table reflects. Any later write clears it."""
        self.write_note(_SOURCE_REVISION_PROPERTY, f"from {revision}")

    def is_derived_from(self, revision: str) -> bool:
        return self.read_note(_SOURCE_REVISION_PROPERTY) == f"from {revision}"

    def forget_source(self) -> None:
        if self.read_note(_SOURCE_REVISION_PROPERTY):
            self.write_note(_SOURCE_REVISION_PROPERTY, "")

    def _publish(self, entry: Location) -> None:
        intent = json.loads((entry / "intent.json").read_text())
        staged_df = self.spark.read.schema(self.schema).parquet((entry / "rows").path)
        self._save(staged_df, "dynamic")
        if intent["clear"]:
            for partition in set(map(tuple, intent["clear"])) - self.partitions_of(
                staged_df
            ):
                self._storage.clear(partition)
        if intent["change"]:
            (self.journal / "applied" / intent["change"]).write_text()
        (entry / "ready").rename("published")

    def _entries(self) -> list[Location]:
        entries_dir = self.journal / "entries"
        return [entries_dir / name for name in entries_dir.names()]

    def _pending(self) -> list[Location]:
        return [entry for entry in self._entries() if (entry / "ready").exists()]

    def _require_settled(self) -> None:
        if self._pending():
            raise IncompleteRewriteError(
                f"{self.place.address} is being rewritten or needs recover()."
            )

    def _save(self, df: DataFrame, overwrite_mode: str | None = None) -> None:
        self.forget_source()
        self._storage.save(conform_to_schema(df, self.schema), overwrite_mode)
