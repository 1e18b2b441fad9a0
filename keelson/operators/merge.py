"""Incremental merges that read and rewrite only the affected partitions of a stored table.

Each function evaluates its input more than once, so it should be cheap to compute or materialized.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from keelson.operators.broadcasts import KeySet, AffectedKeys, prefilter_for_join
from keelson.operators.events import union_by_name
from keelson.sources.tables import StoredTable


def insert_new(
    table: StoredTable,
    df: DataFrame,
    key_cols: Sequence[str],
    batch_id: str | None = None,
) -> StoredTable:
    """Append the rows of ``df`` whose key is not already in the table.

    ``df`` must be unique by ``key_cols``, and a key must always map to the same partition. This
    allows even late-arriving duplicates to be detected without scanning other partitions.
    """
    if table.holds(batch_id):
        return table
    if table.exists():
        existing_keys = table.read(table.partitions_of(df)).select(*key_cols)
        filtered_keys = prefilter_for_join(existing_keys, df.select(*key_cols))
        df = df.join(filtered_keys, list(key_cols), "anti").selectExpr(*df.columns)
    return table.append(df, batch_id)


def upsert(table: StoredTable, df: DataFrame, key_cols: Sequence[str]) -> StoredTable:
    """Replace existing rows that match ``df`` on ``key_cols``, and insert rows with new keys.

    An update may move a row to a different partition, so existing rows are located first by
    scanning only the key columns.
    """
    if not table.exists():
        return table.replace(df)
    changed_keys = KeySet(df.select(*key_cols))
    partitions = table.partitions_of(
        df.unionByName(changed_keys.matching(table.read()))
    )
    return table.replace(
        df, partitions, unmoved=changed_keys.others(table.read(partitions))
    )


def merge_aggregates(
    table: StoredTable,
    df: DataFrame,
    key_cols: Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
    batch_id: str | None = None,
) -> StoredTable:
    """Merge ``df`` into the existing aggregates by key, without shuffling unaffected rows.

    ``agg_func`` reduces any number of rows to one stored row per key, so totals are never
    recomputed from raw events. It may move a key to another partition, so the keys' current
    partitions are located first by scanning only the key columns. Only those are rewritten.
    """
    if table.holds(batch_id):
        return table
    if not table.exists():
        return table.append(agg_func(df), batch_id)
    affected_keys = AffectedKeys(df, key_cols)
    partitions = table.partitions_of(affected_keys.matching(table.read()))
    existing_df = table.read(partitions)
    merged_df = agg_func(union_by_name([affected_keys.matching(existing_df), df]))
    return table.replace(
        merged_df, partitions, batch_id, unmoved=affected_keys.others(existing_df)
    )


def replace_where(table: StoredTable, df: DataFrame, condition: Column) -> StoredTable:
    """Replace the rows matching ``condition`` with ``df`` in a small, unpartitioned table."""
    if table.exists():
        df = df.unionByName(table.read().filter(~condition.eqNullSafe(True)))
    return table.replace(df)
