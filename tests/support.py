"""Helpers for building small test inputs and comparing results."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelson.definitions import get_reference_sql
from keelson.sources.inputs import Source
from keelson.sources.schemas import FEED, PURCHASES, SCHEMAS
from keelson.sources.tables import StoredTable
from keelson.sources.warehouse import Warehouse

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_source(source_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Append a Parquet file to each input table in ``source_dir``. Omitted columns are null.

    Events without an ``event_id`` are assigned a sequential one.
    """
    for name, schema in SCHEMAS.items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        rows = list(tables.get(name, []))
        if name != FEED:
            id_type = str if name == PURCHASES else int
            rows = [
                {"event_id": id_type(part_number * 10**6 + i), **row}
                for i, row in enumerate(rows)
            ]
        if rows or not part_number:
            arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
            pq.write_table(arrow_table, table_dir / "_landing")
            (table_dir / "_landing").rename(table_dir / f"part-{part_number}.parquet")
    return str(source_dir)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema such as "id int, name string"."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """Return all Parquet data files under ``directory``, including those no table references."""
    return set(Path(directory).rglob("part-*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``. Unlike printing it, this is thread-safe."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` in a deterministic order, with timestamps in UTC."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Convert timestamps to UTC and sort ``rows`` by their non-float values, nulls first."""
    rows = [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, 0 if isinstance(v, float) else v) for v in row
        ],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted row lists are equal, with a small relative tolerance for floats."""
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``source``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(source: str, sql: str) -> list[tuple]:
    """Run ``sql`` against the input tables in the UTC time zone and return the sorted rows."""
    with connect_duckdb(source) as connection:
        connection.execute("SET timezone = 'UTC'")
        return sort_rows(connection.sql(sql).fetchall())


def column_types(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    """Return the (column name, Spark type name) pairs of a DuckDB relation."""
    type_names = (str(dtype).lower() for dtype in relation.types)
    return list(
        zip(
            relation.columns,
            (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in type_names),
        )
    )


def assert_matches_reference_sql(
    result_df: DataFrame, job: Callable, source: str
) -> None:
    """Assert that the schema and rows of ``result_df`` match the reference SQL for ``job``."""
    assert_matches_sql(result_df, get_reference_sql(job), source)


def assert_matches_sql(result_df: DataFrame, sql: str, source: str) -> None:
    """Assert that ``result_df`` matches a DuckDB query's schema and rows, including duplicates."""
    with connect_duckdb(source) as connection:
        connection.execute(f"CREATE TABLE expected AS {sql}")
        expected = connection.sql("FROM expected")
        expected_dtypes = column_types(expected)
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} are not {expected_dtypes}"
        if "double" in dict(expected_dtypes).values():
            assert_same_rows(collect_sorted(result_df), sort_rows(expected.fetchall()))
            return
        connection.register("found", result_df.toArrow())
        for left, right in (("found", "expected"), ("expected", "found")):
            unmatched_rows = connection.sql(
                f"FROM {left} EXCEPT ALL FROM {right} LIMIT 3"
            ).fetchall()
            assert not unmatched_rows, f"Rows {left} but not {right}: {unmatched_rows}"


class _FailingWarehouse(Warehouse):
    """A copy of ``warehouse`` with the same run ID that injects a write failure for one table."""

    def __init__(self, warehouse: Warehouse, table_name: str):
        super().__init__(
            warehouse.spark, warehouse.root.path, warehouse.name, warehouse.run_id
        )
        self._table_name = table_name

    def table(
        self, layer: str, name: str, partition_by: str | None = None
    ) -> StoredTable:
        table = super().table(layer, name, partition_by)
        if name == self._table_name:
            table.replace = Mock(side_effect=OSError("power cut"))
        return table


def run_with_write_failure(
    job: Callable, source: Source, warehouse: Warehouse, on_writing: str
) -> Exception:
    """Run ``job``, inject a write failure for table ``on_writing``, and return the exception."""
    with pytest.raises(Exception, match="power cut") as exc_info:
        job(warehouse.spark, source, _FailingWarehouse(warehouse, on_writing))
    return exc_info.value
