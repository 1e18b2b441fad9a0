"""Column-level profiling of the event tables."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    posexplode,
)
from pyspark.sql.types import StringType, StructField

from keelson.operators.events import constant_rows, union_by_name
from keelson.sources.inputs import Source, read_all_validated

# HyperLogLog sketches with 2^13 registers take 4 KB and have a standard error of about 1.2%.
SKETCH_BITS = 13

# Parquet is columnar, so scanning a wide table in batches of columns reads nothing twice, and
# it keeps each scan's generated code small enough for the JVM to compile.
COLUMNS_PER_SCAN = 16


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null and blank counts and an approximate distinct count for each column.

    Each task shuffles only one row of counts and one sketch for each column that it reads.
    """
    spark = next(iter(tables.values())).sparkSession
    labels, unpivoted_dfs = [], []
    for table, df in tables.items():
        for columns in batched(df.schema, COLUMNS_PER_SCAN):
            unpivoted_dfs.append(_cells(df, columns, first_place=len(labels)))
            labels += [f"array('{table}', '{column.name}')" for column in columns]
    indexed_labels = posexplode(expr(f"array({', '.join(labels)})")).alias(
        "place", "label"
    )
    labels_df = constant_rows(spark, indexed_labels)
    return (
        union_by_name([*unpivoted_dfs, labels_df.select("place")])
        .groupBy("place")
        .agg(
            count("is_blank").alias("row_count"),
            (count("is_blank") - count("hash")).alias("null_count"),
            count_if("is_blank").alias("blank_count"),
            hll_sketch_estimate(hll_sketch_agg("hash", SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )
        .join(labels_df, "place")
        .selectExpr(
            "label[0] AS table_name",
            "label[1] AS column_name",
            "* EXCEPT (place, label)",
        )
    )


def raw_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the six event tables against their schemas and profile all their columns."""
    return profile_columns(read_all_validated(spark, source))


def _cells(
    df: DataFrame, columns: Sequence[StructField], first_place: int
) -> DataFrame:
    """Unpivot ``columns`` into rows of column index (``place``), value ``hash`` and ``is_blank``.

    Values are hashed because the HLL sketch supports only some types and ignores empty strings.
    """
    cell_exprs = []
    for index, column in enumerate(columns, first_place):
        name = f"`{column.name}`"
        is_blank = (
            f"ltrim({name}) <=> ''" if column.dataType == StringType() else "false"
        )
        cell_exprs.append(
            f"{index}, if({name} IS NULL, NULL, xxhash64({name})), {is_blank}"
        )
    return df.selectExpr(
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (place, hash, is_blank)"
    )
