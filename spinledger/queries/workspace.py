"""Warehouse setup and history resolution for the query entry points."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.sources.inputs import Inputs
from spinledger.sources.scratch import scratch_path
from spinledger.sources.warehouse import Warehouse


def open_warehouse(
    spark: SparkSession, warehouse_dir: str | None = None, **locations: str | None
) -> Warehouse:
    """Open ``warehouse_dir``, or a new warehouse in the session's shared checkpoint directory."""
    location_overrides = {
        table: location for table, location in locations.items() if location
    }
    return Warehouse(
        spark, warehouse_dir or scratch_path(spark, "warehouse"), location_overrides
    )


def open_warehouse_with_history(
    inputs: Inputs,
    warehouse_dir: str | None = None,
    table: str = "history",
    **locations: str | None,
) -> Warehouse:
    """Open a warehouse with ``open_warehouse``, importing the input history if it has none."""
    warehouse = open_warehouse(inputs.spark, warehouse_dir, **locations)
    history = warehouse.history(table)
    if history.needs_import():
        history.import_plays(inputs.history)
    return warehouse


def resolve_history(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Return the explicitly configured history, else the warehouse's, else the default input."""
    if inputs.history_at or warehouse.history().needs_import():
        return inputs.history
    return warehouse.read("history")
