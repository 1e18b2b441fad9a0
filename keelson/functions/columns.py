"""Helpers for common column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, expr, lit, when


def flag_column(name: str) -> Column:
    """Return a literal true column called ``name``, used to tag one table's rows in a union."""
    return lit(True).alias(name)


def only_if(condition: Column | str, column: str) -> Column:
    """Return ``column`` where ``condition`` is true, otherwise null, which aggregates ignore.

    As in ``DataFrame.where``, the condition may be a SQL string.
    """
    return when(
        expr(condition) if isinstance(condition, str) else condition, col(column)
    )


def constant_map(entries: Mapping) -> Column:
    """Build a literal map column from a small dictionary."""
    return create_map(*(lit(part) for entry in entries.items() for part in entry))
