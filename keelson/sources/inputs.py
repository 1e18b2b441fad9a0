"""Batch and streaming readers for the input tables, with schema validation."""

from collections.abc import Mapping, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelson.session import run_concurrently
from keelson.sources.files import Folder
from keelson.sources.schemas import EVENT_TABLES, SCHEMAS

# A job's input: a directory with one ``<table>.parquet`` file or subdirectory per table, or
# DataFrames keyed by table name, such as catalog tables or a warehouse layer.
Source = str | PathLike | Mapping[str, DataFrame]

# Cap the micro-batch size so that a stream with a large backlog commits as it catches up.
MAX_BYTES_PER_TRIGGER = 256 * 2**30


class SchemaError(ValueError):
    """Raised when a table or declared column is missing, or a column has the wrong type."""


def catalog_source(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Build a job source from the input tables that exist in a catalog database."""
    tables = {name: f"{database}.{name}" for name in SCHEMAS}
    exists = spark.catalog.tableExists
    return {name: spark.table(table) for name, table in tables.items() if exists(table)}


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Lazily read an input table with its declared schema, without opening any files."""
    if isinstance(source, Mapping):
        return _get_provided_table(source, name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def read_validated(
    spark: SparkSession, source: Source, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read an input table, or only ``columns``, validated against the declared schema.

    Parquet reads a missing column as nulls, so jobs that persist their input validate it first.
    """
    expected = StructType(
        [SCHEMAS[name][column] for column in columns or SCHEMAS[name].names]
    )
    df = _read_with_inferred_schema(spark, source, name)
    validate_schema(name, df.schema, expected)
    return df.selectExpr(*expected.names)


def read_available_columns(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the declared columns that are present in an input table and validate their types.

    A job fails only if it references a missing column, and the error names that column. A stored
    layer with a subset of the columns can therefore feed any job that needs only that subset.
    """
    df = _read_with_inferred_schema(spark, source, name)
    available_columns = {column.lower() for column in df.columns}
    expected = StructType(
        [field for field in SCHEMAS[name] if field.name in available_columns]
    )
    validate_schema(name, df.schema, expected)
    return df.selectExpr(*expected.names)


def read_all_validated(
    spark: SparkSession,
    source: Source,
    names: Sequence[str] = EVENT_TABLES,
    columns: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Read and validate the given tables (all event tables by default), keyed by name."""

    def read(name: str) -> DataFrame:
        return read_validated(spark, source, name, columns and columns[name])

    return dict(zip(names, run_concurrently(spark, read, names)))


def validate_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise a ``SchemaError`` listing all missing columns and type mismatches, if any."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(
            f"Table {name} does not match its declared schema: {'; '.join(errors)}"
        )


def stream_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    The schema is validated first, unless no files have arrived yet. A mapping source must contain
    streaming DataFrames, which lets the same jobs run on any streaming source.
    """
    if isinstance(source, Mapping):
        return _get_provided_table(source, name)
    if (Folder(spark, source) / f"{name}.parquet").names():
        read_validated(spark, source, name)
    # The braces make the path a glob, which matches either a single file or a directory.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
        .parquet(f"{source}/{{{name}.parquet}}")
    )


def _get_provided_table(source: Mapping[str, DataFrame], name: str) -> DataFrame:
    if name not in source:
        raise SchemaError(
            f"Table {name} is missing; the source has: {', '.join(source) or 'none'}"
        )
    return source[name]


def _read_with_inferred_schema(
    spark: SparkSession, source: Source, name: str
) -> DataFrame:
    if isinstance(source, Mapping):
        return _get_provided_table(source, name)
    return spark.read.parquet(f"{source}/{name}.parquet")
