"""Skew-aware multiway left join on a single key, keeping every combination of matching rows.

A key with a, b, c and d rows on four sides produces a * b * c * d rows, so a few thousand input
rows can keep one task running for hours with no sign of skew in the input statistics. These hot
keys are detected by counting first. Each side is then salted into slices, and each combination of
slices is joined as a separate grid cell. This is the "shares" algorithm from Afrati and Ullman,
"Optimizing Joins in a Map-Reduce Environment".
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    log,
)

from keelson.operators.events import union_by_name
from keelson.operators.skew import (
    MAX_SLICES,
    explode_slices,
    broadcast_top_keys,
    rows_per_slice,
    salt_rows,
)
from keelson.session import get_shuffle_partitions


class JoinSide(NamedTuple):
    """A join input: a DataFrame and the names of its join key and row ID columns."""

    rows: DataFrame
    key: str
    row_id: str


def fan_out_join(parent: JoinSide, children: Sequence[JoinSide]) -> DataFrame:
    """Left-join ``parent`` to each of ``children``. Column names must be unique across sides.

    Parent rows with a null key cannot match and bypass the join. Only hot keys are salted.
    """
    null_key_df = parent.rows.filter(isnull(parent.key))
    sides = [
        side._replace(rows=side.rows.filter(isnotnull(side.key)))
        for side in (parent, *children)
    ]
    grid = _plan_salt_grid(sides)
    if grid is None:
        return union_by_name([_join_unsalted(sides), null_key_df])
    unsalted_sides = [
        side._replace(rows=side.rows.join(grid, col(side.key) == col("_key"), "anti"))
        for side in sides
    ]
    return union_by_name(
        [_join_unsalted(unsalted_sides), _join_salted(sides, grid), null_key_df]
    )


def _join_unsalted(sides: Sequence[JoinSide]) -> DataFrame:
    parent, *children = sides
    joined = parent.rows
    for child in children:
        joined = joined.join(child.rows, col(parent.key) == col(child.key), "left")
    return joined


def _plan_salt_grid(sides: Sequence[JoinSide]) -> DataFrame | None:
    """Find the keys with the largest join output and compute each side's slice count.

    Raising every side's row count to the same exponent gives about one cell per slice of output
    rows, and assigns the most slices to the largest side.
    """
    rows_per_cell = rows_per_slice(sides[0].rows.sparkSession)
    count_cols = [f"rows_{index}" for index in range(len(sides))]
    keys = union_by_name(
        side.rows.select(col(side.key).alias("_key"), lit(1.0).alias(c))
        for side, c in zip(sides, count_cols)
    )
    output_rows = col("_output")
    hot_keys = (
        keys.groupBy("_key")
        .agg(*(coalesce(F.sum(c), lit(1.0)).alias(c) for c in count_cols))
        .withColumn("_output", math.prod(map(col, count_cols)))
        .filter(output_rows > rows_per_cell)
    )
    exponent = log(least(output_rows / rows_per_cell, lit(MAX_SLICES))) / log(
        output_rows
    )
    slices = (
        ceil(F.pow(c, exponent)).alias(f"_slices_{i}") for i, c in enumerate(count_cols)
    )
    return broadcast_top_keys(hot_keys.select("_key", output_rows, *slices), "_output")


def _join_salted(sides: Sequence[JoinSide], grid: DataFrame) -> DataFrame:
    parent, *children = sides
    # Cells have small inputs but large outputs. Without an explicit repartition, Spark would
    # coalesce them into a few tasks, or broadcast the other sides and skip the shuffle entirely.
    num_tasks = get_shuffle_partitions(parent.rows.sparkSession)
    joined = _replicate_to_cells(sides, 0, grid).repartition(
        num_tasks, parent.key, "_cell_0"
    )
    for index, child in enumerate(children, start=1):
        salted_child = _replicate_to_cells(sides, index, grid).drop(*grid.columns)
        join_condition = [
            col(parent.key) == col(child.key),
            col("_cell_0") == col(f"_cell_{index}"),
        ]
        # A side with multiple slices always has rows for the key. If one slice happens to be
        # empty, the null-padded row from the left join is spurious and must be dropped.
        is_valid = isnotnull(child.key) | (col(f"_slices_{index}") == 1)
        joined = joined.join(salted_child, join_condition, "left").filter(is_valid)
    return joined.select(*(column for side in sides for column in side.rows.columns))


def _replicate_to_cells(
    sides: Sequence[JoinSide], index: int, grid: DataFrame
) -> DataFrame:
    """Salt one side's hot-key rows and replicate them to every cell that includes their slice.

    A cell ID is a mixed-radix number with one digit per side. A row's salt sets the digit for its
    own side, and its replicas cover all values of the lower and higher digits.
    """
    side = sides[index]
    slice_cols = [f"_slices_{i}" for i in range(len(sides))]
    num_slices = col(slice_cols[index])
    lower_radix = math.prod(map(col, slice_cols[:index]), start=lit(1))
    upper_radix = math.prod(map(col, slice_cols[index + 1 :]), start=lit(1))
    hot_df = side.rows.join(grid, col(side.key) == col("_key"))
    cell_id = col("_below") + lower_radix * (col("_slice") + num_slices * col("_above"))
    return (
        salt_rows(hot_df, num_slices, [side.key, side.row_id])
        .withColumn("_below", explode_slices(lower_radix))
        .withColumn("_above", explode_slices(upper_radix))
        .withColumn(f"_cell_{index}", cell_id)
        .drop("_below", "_slice", "_above")
    )
