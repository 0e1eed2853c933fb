"""Read and write history rows as date-partitioned CSV with headers, for landing and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import DateType, IntegerType

from spinledger.functions.instants import PACIFIC, local_date
from spinledger.operators.joins import skew_join
from spinledger.schemas import PLAY_HISTORY, WHOLE, struct_of
from spinledger.sources.csv_files import csv_location, read_csv, write_csv
from spinledger.sources.files import Location
from spinledger.sources.tables import Table
from spinledger.sources.warehouse import Warehouse

DATED_RECORD = struct_of(PLAY_HISTORY, landing_day=DateType())

# Each extract file holds many batches, so every record carries its source batch and position.
EXTRACT_RECORD = struct_of(
    PLAY_HISTORY, batch_id=WHOLE, position=IntegerType(), landing_day=DateType()
)

# Schemas of the warehouse zones that hold one folder of date-partitioned CSV per load or export.
CSV_ZONES = {
    "landing": DATED_RECORD,
    "exports": DATED_RECORD,
    "staging": EXTRACT_RECORD,
    "landed_extracts": EXTRACT_RECORD,
    "spent_extracts": EXTRACT_RECORD,
}


def write_dated_csv(plays: DataFrame, path: str) -> None:
    """Write plays to a new folder partitioned by ``landing_day``, sorting each file newest first."""
    write_csv(
        plays.select(*DATED_RECORD.names), path, ["landing_day"], [desc("played_at")]
    )


def read_dated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read plays written by ``write_dated_csv``, preserving their types and values."""
    return read_csv(spark, path, DATED_RECORD)


def write_extract(plays: DataFrame, path: str) -> None:
    """Write polled plays like ``write_dated_csv``, sorted by batch and then newest first."""
    sort_columns = ["batch_id", desc("played_at"), "position"]
    write_csv(plays.select(*EXTRACT_RECORD.names), path, ["landing_day"], sort_columns)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read plays written by ``write_extract``, preserving their types and values."""
    return read_csv(spark, path, EXTRACT_RECORD)


def complete_folders(
    spark: SparkSession, zone_path: str, pattern: str = "*"
) -> list[str]:
    """List the names of a zone's folders that have a ``_SUCCESS`` marker, oldest first."""
    root = Location(spark, zone_path)
    return sorted(
        name for name in root.names(pattern) if (root / name / "_SUCCESS").exists()
    )


def csv_tables(warehouse: Warehouse) -> list[Table]:
    """Open every CSV folder in a warehouse as a table, completing any interrupted rewrite."""
    tables = []
    for zone, schema in CSV_ZONES.items():
        path = warehouse.path(zone)
        for name in Location(warehouse.spark, path).names():
            location = csv_location(f"{path}/{name}")
            journal = f"{path}.journal/{name}"
            tables.append(
                Table(warehouse.spark, location, schema, ["landing_day"], journal)
            )
            tables[-1].recover()
    return tables


def export_history(history: DataFrame, path: str, zone: str = PACIFIC) -> None:
    """Export the history as CSV, partitioned by the local date of each batch's latest play."""
    batch_key = ["user_id", "upload_timestamp"]
    batch_days = history.groupBy(*batch_key).agg(
        local_date(F.max("played_at"), zone).alias("landing_day")
    )
    write_dated_csv(skew_join(history, batch_days, batch_key), path)
