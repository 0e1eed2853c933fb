"""Row-level reshaping operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, inline_outer, lit, struct


def with_materialized_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream steps reuse their values without recomputing them.

    Catalyst inlines a projected expression into the filters and lambdas that reference it, but it
    cannot inline a column produced by a generator.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline_outer(array(values)))


def stack_columns(
    label_column: str,
    names: Iterable[str],
    get_columns: Callable[[str], dict[str, Column]],
) -> Column:
    """Generate one row per name, with the name in ``label_column``, then ``get_columns(name)``.

    Unlike ``unpivot``, this can produce multiple value columns.
    """

    def build_row(name: str) -> Column:
        values = [value.alias(column) for column, value in get_columns(name).items()]
        return struct(lit(name).alias(label_column), *values)

    return inline(array(*map(build_row, names)))
