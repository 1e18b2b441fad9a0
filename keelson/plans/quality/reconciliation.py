"""Checksum reconciliation of the stored layers against their source events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    equal_null,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from keelson.functions.keys import content_hash
from keelson.operators.counts import totals_by_layer
from keelson.operators.events import union_by_name
from keelson.plans.layers.raw import with_join_key
from keelson.plans.layers.refresh import run_refresh
from keelson.plans.layers.slim import (
    USERS,
    select_warehouse_columns,
    find_unregistered_users,
)
from keelson.plans.layers.star import DIMENSIONS, FACT, to_dimensions, join_wide_fact
from keelson.sources.inputs import Source, read_all_validated
from keelson.sources.schemas import REGISTRATIONS, SESSIONS
from keelson.sources.warehouse import BI, RAW, WAREHOUSE, Output, open_warehouse

# A table's layer and name.
TableRef = tuple[str, str]


def layer_reconciliation(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Compare every table of the raw, warehouse and reporting layers with ``source``.

    A table ``matches`` if its checksum (the sum of its row hashes) equals the expected checksum.
    This detects missing, duplicate and modified rows regardless of order, without shuffling the
    stored rows. If the warehouse is empty, the layers are built first.
    """
    warehouse = open_warehouse(spark, output)
    if not warehouse.tables(RAW):
        run_refresh(warehouse, source, as_of=None, stop_before="views")

    raw_tables = {
        name: with_join_key(df)
        for name, df in read_all_validated(spark, source).items()
    }
    warehouse_tables = {
        name: select_warehouse_columns(df, name) for name, df in raw_tables.items()
    }
    warehouse_tables[USERS] = find_unregistered_users(
        warehouse_tables[SESSIONS], warehouse_tables[REGISTRATIONS]
    )
    layers = {
        RAW: raw_tables,
        BI: to_dimensions(warehouse_tables) | {FACT: join_wide_fact(warehouse_tables)},
    }
    expected_tables = {
        (layer, name): df for layer in layers for name, df in layers[layer].items()
    }
    # A dimension should hold the same values as its warehouse table, so they share one checksum.
    equivalent_refs = {
        (WAREHOUSE, name): (BI, DIMENSIONS[name].name) for name in warehouse_tables
    }
    stored_tables = {
        ref: warehouse.table(*ref).read()
        for ref in [*expected_tables, *equivalent_refs]
    }
    source_checksums_df = _compute_table_checksums(
        expected_tables, "source"
    ).withColumn("place", explode(_table_refs(equivalent_refs)))
    source_checksums_df = source_checksums_df.select("place.*", "source_rows", "source")
    return (
        union_by_name(
            [source_checksums_df, _compute_table_checksums(stored_tables, "stored")]
        )
        .groupBy("layer", "table_name")
        .agg(
            *(
                zeroifnull(F.max(name)).alias(name)
                for name in ("source_rows", "stored_rows")
            ),
            equal_null(F.max("source"), F.max("stored")).alias("matches"),
        )
    )


def _compute_table_checksums(
    tables: Mapping[TableRef, DataFrame], side: str
) -> DataFrame:
    """Return each table's row count (``<side>_rows``) and sum of row hashes (``<side>``)."""
    row_hashes = {ref: _hashes(df, side) for ref, df in tables.items()}
    totals_df = totals_by_layer(row_hashes, [side], F.sum(side).alias(side))
    return totals_df.withColumnRenamed("row_count", f"{side}_rows")


def _table_refs(equivalent_refs: Mapping[TableRef, TableRef]) -> Column:
    """Return (``layer``, ``table_name``) structs for a row's table and its equivalent, if any."""

    def to_struct(layer: str, name: str) -> Column:
        return struct(lit(layer).alias("layer"), lit(name).alias("table_name"))

    row_ref = struct("layer", "table_name")
    aliases = (
        when(row_ref == to_struct(*ref), to_struct(*alias))
        for alias, ref in equivalent_refs.items()
    )
    return array_compact(array(row_ref, *aliases))


def _hashes(df: DataFrame, output_column: str) -> DataFrame:
    return df.select(
        content_hash(df.columns).cast("decimal(28,0)").alias(output_column)
    )
