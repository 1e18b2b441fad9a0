"""Input tables are validated against their declared schemas."""

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from keelson import streaming
from keelson.jobs import JOBS
from keelson.plans import kpis, layers
from keelson.plans.layers.refresh import RefreshError
from keelson.sources.inputs import SchemaError, read_validated, read_table
from keelson.sources.schemas import (
    EVENT_SCHEMAS,
    PURCHASES,
    SCHEMAS,
    SESSIONS,
    WAREHOUSE_COLUMNS,
)
from tests.support import assert_matches_reference_sql, list_data_files, write_source

JOBS_WITH_OUTPUT = [
    job for job in JOBS.values() if "output" in inspect.signature(job).parameters
]


@pytest.fixture
def drifted_source(tmp_path):
    """Write a source whose purchases lack ``platform`` and store ``usd_cost`` as a double."""
    source = write_source(tmp_path, {})
    (file,) = list_data_files(tmp_path / f"{PURCHASES}.parquet")
    purchases = pq.read_table(file).drop_columns(["platform", "usd_cost"])
    pq.write_table(
        purchases.append_column("usd_cost", pa.array([], pa.float64())), file
    )
    return source


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schema_matches_sample_data(spark, sample_source, name):
    sample_df = spark.read.parquet(f"{sample_source}/{name}.parquet")

    assert sorted(sample_df.dtypes) == sorted(
        read_table(spark, sample_source, name).dtypes
    )


def test_warehouse_columns_exist_in_declared_schemas():
    for name, columns in WAREHOUSE_COLUMNS.items():
        assert set(columns) <= set(EVENT_SCHEMAS[name].names)


def test_schema_error_lists_every_missing_and_mistyped_column(spark, drifted_source):
    error_pattern = r"in_app_purchase .* platform is missing; usd_cost is double, not decimal\(18,2\)"

    with pytest.raises(SchemaError, match=error_pattern):
        read_validated(spark, drifted_source, PURCHASES)


@pytest.mark.parametrize(
    "job",
    [
        layers.raw_layer_load,
        layers.warehouse_layer_build,
        streaming.stream_hourly_revenue,
    ],
)
def test_no_table_is_written_on_schema_mismatch(spark, drifted_source, warehouse, job):
    with pytest.raises(SchemaError):
        job(spark, drifted_source, warehouse)

    assert not list_data_files(warehouse.root.path)


def test_accepts_dataframe_source_with_uppercase_columns(spark, odd_source):
    sessions_df = read_table(spark, odd_source, SESSIONS)
    source = {SESSIONS: sessions_df.toDF(*map(str.upper, sessions_df.columns))}

    for job in (kpis.active_users, layers.session_dimension):
        assert_matches_reference_sql(job(spark, source), job, odd_source)


def test_schema_error_names_missing_table(spark):
    with pytest.raises(SchemaError, match="Table session_started is missing"):
        kpis.active_users(spark, {})


@pytest.fixture(scope="module")
def source_without_times(tmp_path_factory):
    """Write a source without the timestamp columns required by every job that writes a table."""
    source = write_source(tmp_path_factory.mktemp("timeless"), {})
    for file in list_data_files(source):
        table = pq.read_table(file)
        timestamp_columns = {"event_timestamp", "landed_at"}.intersection(
            table.column_names
        )
        pq.write_table(table.drop_columns(timestamp_columns), file)
    return source


@pytest.mark.concurrent
@pytest.mark.parametrize("job", JOBS_WITH_OUTPUT)
def test_job_with_output_fails_on_missing_column(
    spark, source_without_times, warehouse, job
):
    expected_errors = SchemaError, AnalysisException, RefreshError

    with pytest.raises(expected_errors, match="event_timestamp|landed_at"):
        job(spark, source_without_times, warehouse)

    assert not list_data_files(warehouse.root.path)
