"""Delete all rows for users with an approved erasure request."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnotnull, lit

from keelson.functions.columns import flag_column, only_if
from keelson.operators.broadcasts import KeySet
from keelson.operators.counts import totals_by_table
from keelson.operators.events import union_by_name, distinct_user_ids
from keelson.session import run_concurrently
from keelson.sources.inputs import Source, read_all_validated
from keelson.sources.schemas import ERASED_AT, EVENT_TABLES
from keelson.sources.scratch import materialize
from keelson.sources.tables import StoredTable
from keelson.sources.warehouse import RETAINED, Output, open_warehouse


class ResidualFilesError(RuntimeError):
    """Raised after a purge when ``folders`` written by other runs may still contain erased rows."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "To finish the erasure, delete these folders, or resume the runs that they are named "
            f"for: {' '.join(folders)}"
        )
        self.folders = folders


def purge_erased_users(
    tables: Mapping[str, StoredTable],
    pending: StoredTable,
    erasure_sources: Iterable[DataFrame] = (),
) -> DataFrame:
    """Purge from ``tables`` all users marked as erased there or in ``erasure_sources``.

    Marked rows without a user ID are also deleted. The purge removes the erasure markers it relies
    on, so user IDs are first checkpointed in ``pending``, which is cleared once every table is
    purged. If interrupted, call again to purge the remaining tables. Returns this call's deletion
    counts per table.

    A run removes only the files it wrote. Raises ``ResidualFilesError`` listing any folders that
    still contain superseded files from other runs.
    """
    spark = pending.spark
    snapshots = {name: table.read() for name, table in tables.items()}
    marker_sources = (*snapshots.values(), *erasure_sources)
    marked_ids = [
        df.filter(_is_marked_erased(df)).select("user_id") for df in marker_sources
    ]
    if pending.exists():
        marked_ids.append(pending.read())
    erased_ids = pending.replace(distinct_user_ids(union_by_name(marked_ids))).read()

    deletion_counts = materialize(_count_deletions(snapshots, erased_ids))
    affected_tables = {
        row.table_name for row in deletion_counts.filter("rows_deleted > 0").collect()
    }
    erased_users = KeySet(erased_ids)

    def purge(name: str) -> list[str]:
        if name in affected_tables:
            unmarked = snapshots[name].filter(~_is_marked_erased(snapshots[name]))
            tables[name].replace(erased_users.others(unmarked))
        return tables[name].remove_superseded()

    residual_folders = [
        folder
        for folders in run_concurrently(spark, purge, tables)
        for folder in folders
    ]
    stale_checkpoints = pending.replace(erased_ids.filter("false")).remove_superseded()
    residual_folders += [
        path
        for path in stale_checkpoints
        if spark.read.schema(erased_ids.schema).parquet(path).count()
    ]
    if residual_folders:
        raise ResidualFilesError(residual_folders)
    return (
        totals_by_table({name: table.read() for name, table in tables.items()})
        .withColumnRenamed("row_count", "rows_after")
        .join(deletion_counts, "table_name", "left")
        .select(
            "table_name", "rows_before", "rows_deleted", "rows_after", "users_deleted"
        )
        .fillna(0)
    )


def erased_users_purge(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Purge erased users from stored copies of the six event tables, creating any missing copies.

    Erasure markers apply whether they appear in the copies or only in ``source``. The next call for
    the same warehouse resumes an interrupted purge under its original run ID.
    """
    warehouse = open_warehouse(spark, output)
    events = read_all_validated(spark, source)
    run_log = warehouse.root / RETAINED / "_purges"
    run_number = len((run_log / "ended").names())
    if not (run_log / "begun").has(f"{run_number}.json"):
        (run_log / "begun").add_record(
            f"{run_number}.json", {"run_id": warehouse.run_id}
        )
    run_record = (run_log / "begun").read_record(f"{run_number}.json")
    warehouse = warehouse.as_run(run_record["run_id"])

    def get_or_create_table(name: str) -> StoredTable:
        table = warehouse.table(RETAINED, name)
        return table if table.exists() else table.replace(events[name])

    tables = dict(
        zip(EVENT_TABLES, run_concurrently(spark, get_or_create_table, EVENT_TABLES))
    )
    pending = warehouse.table(RETAINED, "pending_erasure")
    try:
        report = purge_erased_users(tables, pending, events.values())
    except ResidualFilesError:
        (run_log / "ended").add_record(f"{run_number}.json", run_record)
        raise
    (run_log / "ended").add_record(f"{run_number}.json", run_record)
    return report


def _is_marked_erased(df: DataFrame) -> Column:
    return isnotnull(ERASED_AT) if ERASED_AT in df.columns else lit(False)


def _count_deletions(
    tables: Mapping[str, DataFrame], erased_ids: DataFrame
) -> DataFrame:
    user_rows = union_by_name(
        df.select(
            lit(name).alias("table_name"),
            "user_id",
            _is_marked_erased(df).alias("marked"),
        )
        for name, df in tables.items()
    )
    return (
        user_rows.groupBy("table_name", "user_id")
        .agg(count("*").alias("all_rows"), count_if("marked").alias("marked_rows"))
        .join(erased_ids.select("user_id", flag_column("erased")), "user_id", "left")
        .groupBy("table_name")
        .agg(
            F.sum("all_rows").alias("rows_before"),
            F.sum(coalesce(only_if("erased", "all_rows"), "marked_rows")).alias(
                "rows_deleted"
            ),
            count("erased").alias("users_deleted"),
        )
    )
