"""Tests that table writes are atomic and merges rewrite only the affected data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from keelson.operators.merge import merge_aggregates, insert_new, replace_where, upsert
from keelson.sources.scratch import CHECKPOINT_SETTING, Scratch
from keelson.sources.warehouse import Warehouse
from tests.support import list_data_files, make_df, sort_rows, collect_sorted

COLUMNS = "id int, day int, amount bigint"
ROWS = [(1, 1, 10), (2, 1, 20), (3, 2, 30), (4, None, 40)]


@pytest.fixture
def table(spark, warehouse):
    return warehouse.table("layer", "amounts", "day").replace(
        make_df(spark, ROWS, COLUMNS)
    )


def get_partition_files(table, *days):
    return set(table.read(days).inputFiles())


def test_reading_missing_table_fails(warehouse):
    with pytest.raises(FileNotFoundError, match="amounts"):
        warehouse.table("layer", "amounts").read()


def test_replacing_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()

    table.replace(snapshot_df.filter("id > 2"))

    assert collect_sorted(table.read()) == ROWS[2:]
    assert collect_sorted(snapshot_df) == ROWS


@pytest.mark.parametrize("schema", [None, COLUMNS])
def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, table, schema):
    table.replace(table.read())

    with pytest.raises(Exception, match="read-this-table-through-keelson"):
        spark.read.load(table.folder.path, "parquet", schema).count()


def test_failed_replace_preserves_existing_rows(table, warehouse):
    failing_df = table.read().withColumn(
        "id", expr("if(id = 3, raise_error('disk full'), id)")
    )

    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)

    assert collect_sorted(warehouse.table("layer", "amounts").read()) == ROWS


def test_append_rejects_mismatched_columns(table):
    with pytest.raises(ValueError, match="columns"):
        table.append(table.read().drop("amount"))


def test_replayed_batch_is_ignored(spark, table, warehouse):
    batch_df = make_df(spark, [(5, 2, 50)], COLUMNS)

    table.append(batch_df, batch="7")
    reopened_table = warehouse.table("layer", "amounts").append(batch_df, batch="7")

    assert collect_sorted(reopened_table.read()) == [*ROWS, (5, 2, 50)]
    assert collect_sorted(reopened_table.read_last_batch()) == [(5, 2, 50)]


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.append(make_df(spark, [(5, 2, 50)], COLUMNS))
    unaffected_files = get_partition_files(table, "1")

    table.compact()

    assert collect_sorted(table.read()) == [*ROWS, (5, 2, 50)]
    assert len(get_partition_files(table, "2")) == 1
    assert get_partition_files(table, "1") == unaffected_files


def test_run_removes_only_its_own_superseded_directories(spark, table, warehouse):
    first_run_files = list_data_files(table.folder.path)
    second_run_table = Warehouse(spark, warehouse.root.path).table("layer", "amounts")
    second_run_table.replace(make_df(spark, ROWS[:2], COLUMNS)).replace(
        make_df(spark, ROWS[:1], COLUMNS)
    )

    (retained_dir,) = second_run_table.remove_superseded()

    assert list_data_files(retained_dir) == first_run_files
    assert len(list_data_files(table.folder.path) - first_run_files) == 1
    assert collect_sorted(second_run_table.read()) == ROWS[:1]


def test_catalog_entry_reflects_table_updates(spark, table, warehouse):
    qualified_name = warehouse.register("layer", "amounts")
    assert (
        collect_sorted(spark.table(qualified_name).select("id", "day", "amount"))
        == ROWS
    )

    table.replace(make_df(spark, [(9, 2, 90)], COLUMNS), ["2"])

    assert collect_sorted(spark.table(qualified_name).select("id")) == [
        (1,),
        (2,),
        (4,),
        (9,),
    ]


def test_warehouse_with_same_name_cannot_overwrite_catalog_entries(spark, tmp_path):
    live_warehouse, trial_warehouse = (
        Warehouse(spark, tmp_path / subdir / "twin") for subdir in ("in use", "trial")
    )
    live_warehouse.store("layer", "numbers", spark.range(1))
    qualified_name = live_warehouse.register("layer", "numbers")

    trial_warehouse.store("layer", "numbers", spark.range(5))
    with pytest.raises(ValueError, match="twin_layer is not this warehouse's"):
        trial_warehouse.register("layer", "numbers")

    assert spark.table(qualified_name).count() == 1


def test_insert_new_skips_existing_keys_without_rewriting_files(spark, table):
    existing_files = set(table.read().inputFiles())

    insert_new(
        table, make_df(spark, [(3, 2, 0), (4, None, 0), (5, None, 50)], COLUMNS), ["id"]
    )

    assert collect_sorted(table.read()) == [*ROWS, (5, None, 50)]
    assert existing_files < set(table.read().inputFiles())


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(spark, table):
    unaffected_files = get_partition_files(table, "2")

    upsert(table, make_df(spark, [(1, 7, 11), (4, 7, 44), (5, 7, 50)], COLUMNS), ["id"])

    assert collect_sorted(table.read()) == [
        (1, 7, 11),
        (2, 1, 20),
        (3, 2, 30),
        (4, 7, 44),
        (5, 7, 50),
    ]
    assert get_partition_files(table, "2") == unaffected_files


def test_merge_aggregates_adds_to_existing_totals(spark, table):
    def sum_amounts(df):
        return df.groupBy("id", "day").agg(F.sum("amount").alias("amount"))

    merge_aggregates(
        table,
        make_df(spark, [(1, 1, 1), (1, 1, 2), (6, 3, 4)], COLUMNS),
        ["id"],
        sum_amounts,
    )

    assert collect_sorted(table.read()) == [(1, 1, 13), *ROWS[1:], (6, 3, 4)]


def test_replace_where_keeps_rows_when_condition_is_null(spark, table):
    replace_where(table, make_df(spark, [(9, 1, 90)], COLUMNS), col("day") == 1)

    assert collect_sorted(table.read()) == sort_rows([*ROWS[2:], (9, 1, 90)])


def test_scratch_uses_checkpoint_directory_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "other").touch()
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))

    with Scratch(session) as scratch:
        assert scratch.stage(session.range(3)).count() == 3
        assert Path(scratch.folder.path).parent == tmp_path

    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_warehouse_enables_concurrent_writers_unless_already_configured(
    spark, tmp_path
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    default_session.conf.unset(config_key)
    configured_session.conf.set(config_key, "0")

    for session in (default_session, configured_session):
        Warehouse(session, tmp_path)

    assert (
        default_session.conf.get(config_key),
        configured_session.conf.get(config_key),
    ) == ("10", "0")


def test_rewrite_limits_partitions_per_task_to_avoid_sort(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    df = session.range(30).selectExpr("int(id) AS day", "0 AS task")
    table = Warehouse(session, tmp_path).table("layer", "days", "day").replace(df)

    table.replace(
        df.limit(0), unmoved=table.read().withColumn("task", spark_partition_id())
    )

    partitions_per_task = [
        count for _, count in table.read().groupBy("task").count().collect()
    ]
    assert sum(partitions_per_task) == 30
    assert max(partitions_per_task) < int(
        session.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    )
    assert session.conf.get("spark.sql.files.maxPartitionBytes", None) is None
