"""Row counts and summary metrics for a job's output tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, lit, split

from keelson.functions.columns import flag_column
from keelson.operators.events import constant_rows, union_by_name


def totals_by_table(
    tables: Mapping[str, DataFrame],
    columns: Sequence[Column | str] = (),
    *agg_exprs: Column
) -> DataFrame:
    """Return each ``table_name`` with its ``row_count`` and any ``agg_exprs`` over ``columns``.

    All tables are read in one job. A placeholder row of nulls keeps empty tables in the result, so
    ``agg_exprs`` must ignore nulls. If no columns are selected, counts come from Parquet footers.
    """
    spark = next(iter(tables.values())).sparkSession
    placeholders = constant_rows(spark, explode(lit(list(tables))).alias("table_name"))
    present_flag = flag_column("present")
    labeled_dfs = (
        table.select(lit(name).alias("table_name"), present_flag, *columns)
        for name, table in tables.items()
    )
    return (
        union_by_name([*labeled_dfs, placeholders])
        .groupBy("table_name")
        .agg(count("present").alias("row_count"), *agg_exprs)
    )


def totals_by_layer(
    tables: Mapping[tuple[str, str], DataFrame],
    columns: Sequence[str] = (),
    *agg_exprs: Column
) -> DataFrame:
    """Compute ``totals_by_table`` for tables keyed by ``layer`` and ``table_name``."""
    tables_by_path = {"/".join(key): df for key, df in tables.items()}
    path_parts = split("table_name", "/")
    return (
        totals_by_table(tables_by_path, columns, *agg_exprs)
        .select(path_parts[0].alias("layer"), "*")
        .withColumn("table_name", path_parts[1])
    )
