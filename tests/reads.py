"""Helpers for counting the rows a job reads from storage."""

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import udf

from spinledger.sources.storage import PathLocation


@contextmanager
def counting_rows(spark, owner, name: str, when=lambda *args: True):
    """Yield an accumulator counting each row read from ``owner.name`` calls matching ``when``."""
    original = getattr(owner, name)
    rows_read = spark.sparkContext.accumulator(0)

    def count_row() -> bool:
        rows_read.add(1)
        return True

    def counting_wrapper(*args):
        df = original(*args)
        return (
            df.filter(udf(count_row, "boolean").asNondeterministic()())
            if when(*args)
            else df
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, counting_wrapper)
        yield rows_read


def count_history_rows_read(warehouse):
    def is_history(storage, *_) -> bool:
        return storage.place.address == warehouse.path("history")

    return counting_rows(warehouse.spark, PathLocation, "load", is_history)
