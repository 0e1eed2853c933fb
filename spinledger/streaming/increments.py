"""Helpers for processing streams in micro-batches with at-least-once delivery.

Spark records a micro-batch's offsets before processing it and commits the batch afterwards.
An interrupted micro-batch is retried with the same batch number and rows, so every handler in this
package is idempotent.
"""

import json
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from spinledger.sources.files import Location
from spinledger.sources.scratch import scratch_scope
from spinledger.sources.tables import Table
from spinledger.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int, Warehouse], object]

# Table metadata key identifying the stream whose micro-batches have been applied to the table.
STREAM_ID_PROPERTY = "stream_id"


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint is not the one its tables were built with."""


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    interval: str | None = None,
    batch_tracked_tables: Sequence[str] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``handler`` on each micro-batch, resuming from checkpoint ``name``.

    The query stops once caught up, unless given a trigger ``interval`` such as ``1 hour``.
    ``batch_tracked_tables`` detect retries by batch number. A new checkpoint would restart at zero
    and new data would be mistaken for retries, so a mismatch raises ``CheckpointMismatchError``.
    """
    checkpoint_location = Location(
        warehouse.spark, f"{warehouse.path('progress')}/{name}"
    )
    tables = [warehouse.open(table) for table in batch_tracked_tables]
    for table in tables:
        if table.read_note(STREAM_ID_PROPERTY) not in (
            "",
            get_stream_id(warehouse, name),
        ):
            raise CheckpointMismatchError(
                f"{table.place.address} was not built with the progress in {checkpoint_location.path}. "
                "Restore that progress, or give the stream new locations for both."
            )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        for table in tables:
            if not table.read_note(STREAM_ID_PROPERTY):
                table.write_note(STREAM_ID_PROPERTY, get_stream_id(warehouse, name))
        with scratch_scope(warehouse.spark):
            handler(batch_df, batch_number, warehouse)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_location.path)
        .trigger(**trigger)
        .start()
    )


def get_stream_id(warehouse: Warehouse, name: str) -> str | None:
    """Return the query ID from the named checkpoint's metadata, or None if it does not exist."""
    metadata = Location(
        warehouse.spark, f"{warehouse.path('progress')}/{name}/metadata"
    )
    return json.loads(metadata.read_text())["id"] if metadata.exists() else None


def idempotency_key(batch_number: int) -> str:
    """Return the key that ensures a micro-batch's table rewrite is applied only once."""
    return f"increment-{batch_number}"


def record_seen_keys(
    seen_log: Table, batch_df: DataFrame, batch_number: int, days: Sequence[int]
) -> DataFrame:
    """Append a micro-batch to the seen-keys log and return earlier batches' keys for ``days``.

    A watermark would drop late rows, and deduplicating without one causes unbounded executor
    state. A log partitioned by day avoids both: only the days in the micro-batch are read.
    """
    seen_keys = seen_log.read_days(days).filter(col("increment") < batch_number)
    seen_log.append(batch_df.withColumn("increment", lit(batch_number)))
    return seen_keys


def split_by_time(
    df: DataFrame, time_column: str, num_splits: int = 3
) -> list[DataFrame]:
    """Split rows into consecutive ranges of the non-null ``time_column`` with similar row counts."""
    percentiles = [i / num_splits for i in range(1, num_splits)]
    quantiles = df.agg(
        percentile_approx(unix_micros(time_column), percentiles, 100)
    ).first()[0]
    bounds = quantiles or [0] * len(percentiles)
    bound_conditions = [
        col(time_column) >= timestamp_micros(lit(bound)) for bound in bounds
    ]
    start_conditions = [lit(True), *bound_conditions]
    end_conditions = [*bound_conditions, lit(False)]
    return [
        df.filter(reached_start & ~reached_end)
        for reached_start, reached_end in zip(start_conditions, end_conditions)
    ]


def replay_archive(
    archive: DataFrame, arrival_column: str, source_dir: str, num_splits: int = 3
) -> Iterator[DataFrame]:
    """Append archived rows to ``source_dir`` in chunks by arrival time, yielding a stream after each."""
    for chunk in split_by_time(archive, arrival_column, num_splits):
        chunk.write.mode("append").parquet(source_dir)
        yield archive.sparkSession.readStream.schema(archive.schema).parquet(source_dir)
