"""General-purpose column helpers.

Helpers that span many columns or values build a single SQL expression, which costs one call
into the JVM instead of several per column.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(or_, conditions)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def to_struct(names: Iterable[str]) -> Column:
    """Build a struct from the named columns."""
    return expr(f"struct({', '.join(f'`{name}`' for name in names)})")
