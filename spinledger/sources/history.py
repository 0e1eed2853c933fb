"""The listening history table: append-only and partitioned by day."""

from collections.abc import Sequence
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DateType, IntegerType

from spinledger.functions.instants import utc_date
from spinledger.operators.joins import filter_new_rows
from spinledger.schemas import PLAY_HISTORY, REQUIRED_COLUMNS, TEXT, WHOLE, struct_of
from spinledger.sources.storage import Place
from spinledger.sources.tables import Table, IncompleteRewriteError
from spinledger.sources.tallies import HistoryAggregates

PLAY_KEY = ("user_id", "unique_id")

# Maps each supported partition column to the timestamp column its UTC date is derived from.
PARTITION_SOURCE_COLUMNS = {"play_day": "played_at", "load_day": "upload_timestamp"}

# Lineage stored with every play: the load that added it, its source staged record or polled item
# (if known) and, after compaction, the number of loaded rows it replaces.
LOAD_METADATA = struct_of(
    load_id=TEXT,
    file_id=WHOLE,
    record_no=IntegerType(),
    batch_id=WHOLE,
    position=IntegerType(),
    copies=WHOLE,
)


def new_load_id() -> str:
    """Generate a unique, time-sortable ID for tracing a load's rows and files."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def enforce_required_columns(plays: DataFrame) -> DataFrame:
    """Add checks that fail the job if any required column is null.

    File readers ignore schema nullability, so it has to be enforced per row.
    """
    null_checks = {
        name: expr(
            f"coalesce({name}, raise_error('The required column {name} is null.'))"
        )
        for name in REQUIRED_COLUMNS
    }
    return plays.withColumns(null_checks)


class History(Table):
    """The history table, partitioned by the UTC ``play_day`` or ``load_day`` of its rows."""

    def __init__(
        self,
        spark: SparkSession,
        place: Place | str,
        day: str = "play_day",
        journal_path: str | None = None,
    ):
        schema = struct_of(PLAY_HISTORY, LOAD_METADATA, **{day: DateType()})
        super().__init__(spark, place, schema, [day], journal_path)
        self.day = day
        self._importing = self.journal / "importing"
        self._tallies = HistoryAggregates(spark, f"{self.journal.path}/tallies", day)
        if not self._storage.has_layout():
            raise ValueError(
                f"{self.place.address} is not laid out as a stored history. "
                "Import its plays into a new location, and load into that."
            )

    def add(
        self, plays: DataFrame, load_id: str, same_plays: DataFrame | None = None
    ) -> None:
        """Append plays without deduplicating, and update the aggregates if they are current.

        ``same_plays`` is an optional, cheaper-to-read equivalent of ``plays`` to aggregate instead.
        """
        if self._importing.exists():
            # Retrying the import overwrites the table, which would lose these plays.
            raise IncompleteRewriteError(
                f"The import into {self.place.address} must be finished first."
            )
        # From here until the new revision is recorded, the aggregates are recomputed before use.
        if aggregates_current := self._tallies.is_derived_from(self.revision()):
            plays_to_aggregate = plays if same_plays is None else same_plays
            self._tallies.count_in(self._stored_form(plays_to_aggregate, load_id))
        self.append(self._stored_form(plays, load_id))
        if aggregates_current:
            self._tallies.mark_derived_from(self.revision())

    def tallies(self, recount: bool = False) -> HistoryAggregates:
        """Return the aggregates, recomputed on request or after any write other than ``add``."""
        self._tallies.recover()
        if recount or not self._tallies.is_derived_from(self.revision()):
            self._tallies.recount(self.read())
            self._tallies.mark_derived_from(self.revision())
        return self._tallies

    def needs_import(self) -> bool:
        """Return whether the table does not exist yet or its import was interrupted."""
        return not self.exists() or self._importing.exists()

    def import_plays(self, plays: DataFrame) -> None:
        """Initialize the table from an external history. Imported rows have a null ``load_id``."""
        if not self.needs_import():
            raise FileExistsError(f"{self.place.address} already holds a history.")
        write = self.overwrite if self._importing.exists() else self.append
        self._importing.write_text()
        write(self._stored_form(plays, None))
        self._importing.rename(f"imported-{new_load_id()}")

    def loaded_by(self, load_id: str) -> DataFrame:
        """Return the rows added by the given load."""
        return self.read().filter(col("load_id") == load_id)

    def lacking(self, plays: DataFrame, keys: Sequence[str] = PLAY_KEY) -> DataFrame:
        """Return the ``plays`` not yet in the table. The input must be unique by ``keys``.

        Equal keys must imply an equal ``unique_id``, so the aggregates can prune listing and
        reading to the few partitions that may match. ``plays`` is evaluated several times.
        """
        if not self.exists():
            return plays
        return filter_new_rows(
            plays, self.read_days(self.tallies().days_with_keys_like(plays)), keys
        )

    def revision(self) -> str:
        """Return a token that changes before every write, used to detect stale derived tables."""
        return self.read_note("revision") if self.exists() else "nothing"

    def _stored_form(self, plays: DataFrame, load_id: str | None) -> DataFrame:
        derived_columns = {
            "load_id": lit(load_id),
            self.day: utc_date(PARTITION_SOURCE_COLUMNS[self.day]),
        }
        return enforce_required_columns(plays).withColumns(derived_columns)

    def _save(self, df: DataFrame, overwrite_mode: str | None = None) -> None:
        self.write_note("revision", uuid4().hex)
        super()._save(df, overwrite_mode)
