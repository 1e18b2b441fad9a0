"""Tests that erased users are purged from every data file, even after an interrupted run."""

import pyarrow.parquet as pq
import pytest

from keelson.plans.incremental import erased_users_purge
from keelson.plans.incremental.erasure import ResidualFilesError
from keelson.sources.inputs import read_table
from keelson.sources.schemas import BATTLES, ERASED_AT, EVENT_TABLES, LOGINS
from keelson.sources.warehouse import RETAINED
from tests.support import (
    parse_utc,
    run_with_write_failure,
    list_data_files,
    collect_sorted,
    write_source,
)

pytestmark = pytest.mark.concurrent


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write two users to every event table, marking one as erased in the logins table only."""
    tables = {
        name: [{"user_id": "stays"}, {"user_id": "goes"}] for name in EVENT_TABLES
    }
    tables[LOGINS] += [
        {"user_id": user_id, ERASED_AT: parse_utc("2024-01-20")}
        for user_id in ("goes", None)
    ]
    return write_source(tmp_path_factory.mktemp("erasure"), tables)


def users_in_files(folder):
    columns = (
        pq.ParquetFile(file).read(["user_id"])["user_id"]
        for file in list_data_files(folder)
    )
    return {user_id for column in columns for user_id in column.to_pylist()}


def test_purge_removes_erased_users_from_all_files_and_is_idempotent(
    spark, source, warehouse
):
    erased_users_purge(spark, source, warehouse)
    assert users_in_files(warehouse.root.path) == {"stays"}

    rerun_report = erased_users_purge(spark, source, warehouse.root.path)

    assert collect_sorted(rerun_report) == [
        (name, 1, 0, 1, 0) for name in sorted(EVENT_TABLES)
    ]


def test_restart_completes_purge_after_erasure_markers_are_deleted(
    spark, source, warehouse
):
    warehouse.store(RETAINED, BATTLES, read_table(spark, source, BATTLES))
    run_with_write_failure(erased_users_purge, source, warehouse, on_writing=BATTLES)
    assert users_in_files(warehouse.table(RETAINED, LOGINS).folder.path) == {"stays"}

    report = erased_users_purge(spark, source, warehouse.root.path)

    assert collect_sorted(report.filter("rows_deleted > 0")) == [(BATTLES, 2, 1, 1, 1)]
    assert users_in_files(warehouse.root.path) == {"stays"}


def test_residual_files_are_deleted_only_by_the_run_that_wrote_them(
    spark, source, warehouse
):
    warehouse.store(RETAINED, BATTLES, read_table(spark, source, BATTLES))

    with pytest.raises(ResidualFilesError) as exc_info:
        erased_users_purge(spark, source, warehouse.root.path)

    (residual_dir,) = exc_info.value.folders
    assert users_in_files(residual_dir) == {"stays", "goes"}
    assert collect_sorted(
        warehouse.table(RETAINED, BATTLES).read().select("user_id")
    ) == [("stays",)]

    erased_users_purge(spark, source, warehouse)
    assert users_in_files(warehouse.root.path) == {"stays"}


def test_applies_new_erasure_from_source_and_reports_residual_files(
    spark, tmp_path, warehouse
):
    source = write_source(
        tmp_path, {BATTLES: [{"user_id": "stays"}, {"user_id": "asks later"}]}
    )
    erased_users_purge(spark, source, warehouse.root.path)
    write_source(
        tmp_path,
        {LOGINS: [{"user_id": "asks later", ERASED_AT: parse_utc("2024-02-01")}]},
    )

    with pytest.raises(ResidualFilesError) as exc_info:
        erased_users_purge(spark, source, warehouse.root.path)

    assert collect_sorted(
        warehouse.table(RETAINED, BATTLES).read().select("user_id")
    ) == [("stays",)]
    assert list(map(users_in_files, exc_info.value.folders)) == [
        {"stays", "asks later"}
    ]
