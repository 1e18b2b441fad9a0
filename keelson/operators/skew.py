"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which rules out a side that was just aggregated. It also never splits the right side of a
left join. These joins therefore salt hot keys explicitly. Salting affects only which task joins a
row, not whether the row matches.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

# A key with more rows than this setting is hot, and is salted into slices of about that size.
SLICE_SETTING = "spark.keelson.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000

# Using more slices than a stage has tasks adds no parallelism.
MAX_SLICES = 100_000

# Caps the size of the broadcast hot key list. Any key beyond the cap is left unsalted and accounts
# for at most 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Hot keys are detected by sampling. This is the expected sample count for a key at the threshold.
SAMPLES_PER_HOT_KEY = 200


def rows_per_slice(spark: SparkSession) -> int:
    """Return the configured limit on rows per key in a single task."""
    return int(spark.conf.get(SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(SAMPLES_PER_HOT_KEY / rows_per_slice(spark), 1.0)


def broadcast_top_keys(keys: DataFrame, weight_col: str) -> DataFrame | None:
    """Eagerly collect and broadcast the top ``MAX_HOT_KEYS`` keys by ``weight_col``.

    Return None if ``keys`` is empty.
    """
    top_keys = keys.orderBy(desc(weight_col)).limit(MAX_HOT_KEYS).toArrow()
    if not top_keys.num_rows:
        return None
    return broadcast(keys.sparkSession.createDataFrame(top_keys, keys.schema))


def salt_rows(rows: DataFrame, num_slices: Column, id_cols: Sequence[str]) -> DataFrame:
    """Add a ``_slice`` salt column with values from 0 to ``num_slices - 1``.

    Rows that match on ``id_cols`` must be exact duplicates. The salt is derived from row position,
    so duplicates are spread across slices too. Each partition is sorted first so that a retried
    task assigns the same salts regardless of input order.
    """
    sorted_df = rows.sortWithinPartitions(when(num_slices > 1, xxhash64(*id_cols)))
    position = monotonically_increasing_id()
    return sorted_df.withColumn("_slice", pmod(xxhash64(position), num_slices))


def explode_slices(num_slices: Column) -> Column:
    """Return an expression that replicates a row for each salt from 0 to ``num_slices - 1``."""
    return explode(sequence(lit(0), num_slices - 1))


class HotKeys:
    """The keys in ``rows``, including null, with more rows than fit in one slice.

    Detection scans the key columns once and shuffles only a sample. A key near the threshold may be
    classified either way, which does not affect results. If there are no hot keys, every method
    falls back to the unsalted operation.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self.on = list(on)
        fraction = sample_fraction(rows.sparkSession)
        num_slices = ceil(count("*") / fraction / rows_per_slice(rows.sparkSession))
        keys = rows.select(*(col(column).alias(f"_hot_{column}") for column in self.on))
        keys = keys.sample(fraction, seed=0).groupBy(*keys.columns)
        self._keys = broadcast_top_keys(
            keys.agg(num_slices.alias("_slices")).filter("_slices > 1"), "_slices"
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into non-hot and hot rows. The latter is None if there are no hot keys."""
        if self._keys is None:
            return rows, None
        non_hot, hot = (
            rows.join(self._keys, self._is_hot(), how) for how in ("anti", "semi")
        )
        return non_hot, hot

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to ``lookup``, which should have few rows per key.

        Hot-key rows are salted, and their lookup rows are replicated for each salt value. ``how``
        may be inner, left, semi or anti. A right join is safe only if the result is then aggregated
        by key, because a lookup row is emitted unmatched once for each empty slice.
        """
        if self._keys is None:
            return rows.join(lookup, self.on, how)
        keys, is_hot = self._keys, self._is_hot()
        num_slices = least(coalesce("_slices", lit(1)), lit(MAX_SLICES))
        unsalted = rows.join(keys, is_hot, "anti").withColumn("_slice", lit(0))
        salted = salt_rows(rows.join(keys, is_hot), num_slices, rows.columns)
        replicated = lookup.join(keys, is_hot, "left").withColumn(
            "_slice", explode_slices(num_slices)
        )
        return (
            unsalted.union(salted.drop(*keys.columns))
            .join(replicated.drop(*keys.columns), [*self.on, "_slice"], how)
            .drop("_slice")
        )

    def _is_hot(self) -> Column:
        return reduce(
            operator.and_, (equal_null(name, f"_hot_{name}") for name in self.on)
        )


def spread_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, salting any hot keys in ``rows``."""
    return HotKeys(rows, on).join(rows, lookup, how)
