"""Exact sums and ratios. Monetary amounts stay decimal, so results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, zeroifnull

TOTAL_TYPE = "decimal(28,2)"
RATIO_TYPE = "decimal(36,2)"


def sum_amount(amount: Column | str) -> Column:
    """Sum ``amount``, returning null if all values are null."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_amount_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if all values are null."""
    return zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio(numerator: str, count: str) -> Column:
    """Return ``numerator / count`` rounded half away from zero to 2 places, or null if count is 0.

    Reducing the numerator's precision makes Spark keep a scale of 12 in the quotient. At full
    precision the scale is only 6, which can cause double-rounding errors near a tie.
    """
    return F.round(try_divide(col(numerator).cast(TOTAL_TYPE), count), 2).cast(
        RATIO_TYPE
    )


def ratio_sql(numerator: str, count: str) -> str:
    """Return the SQL equivalent of ``ratio``, for use in views."""
    return f"CAST(round(try_divide(CAST({numerator} AS {TOTAL_TYPE}), {count}), 2) AS {RATIO_TYPE})"
