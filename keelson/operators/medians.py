"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit


def exact_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    bin_width: int,
) -> DataFrame:
    """Compute each group's ``median`` of integer ``value_col``, with frequencies in ``weight_col``.

    A histogram with bins of ``bin_width`` locates the median's bin first, so only the distinct
    values in that bin need sorting. ``group_cols`` must be non-null, null values are ignored, and
    ``df`` is read twice.
    """

    def filter_to_median(
        counts: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        cum_count = F.sum("_count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )
        return counts.withColumn(
            "_before", col("_before") + cum_count - col("_count")
        ).filter("2 * _before <= _total AND 2 * (_before + _count) >= _total")

    df = df.dropna(subset=[value_col]).withColumn(
        "_range", expr(f"{value_col} div {bin_width}")
    )
    bin_cols = [*group_cols, "_range"]
    count_expr = F.sum(weight_col).alias("_count")
    totals = {
        "_total": F.sum("_count").over(Window.partitionBy(*group_cols)),
        "_before": lit(0),
    }
    histogram = df.groupBy(*bin_cols).agg(count_expr).withColumns(totals)
    median_bins = filter_to_median(histogram, list(group_cols), "_range").drop("_count")
    value_counts = (
        df.groupBy(*bin_cols, value_col).agg(count_expr).join(median_bins, bin_cols)
    )
    median_values = filter_to_median(value_counts, bin_cols, value_col)
    return median_values.groupBy(*group_cols).agg(avg(value_col).alias("median"))
