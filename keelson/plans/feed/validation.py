"""Validate the feed's JSON lines against the declared schemas, then load or quarantine them."""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    from_json,
    is_variant_null,
    isnull,
    map_filter,
    map_keys,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import DataType

from keelson.functions.dates import utc_date
from keelson.functions.json_values import fits_type, parse_json_object
from keelson.functions.keys import join_key
from keelson.operators.merge import insert_new
from keelson.session import run_concurrently
from keelson.sources.inputs import Source, read_validated
from keelson.sources.schemas import EVENT_SCHEMAS, EVENT_TABLES, FEED, SCHEMAS
from keelson.sources.scratch import Scratch
from keelson.sources.warehouse import LANDED, Output, open_warehouse

QUARANTINE = "quarantine"
DESTINATIONS = (*EVENT_TABLES, QUARANTINE)
LANDED_DAY = "landed_day"


def validate_lines(feed: DataFrame) -> DataFrame:
    """Add validation results to each line of ``feed``, which may be a streaming DataFrame.

    ``status`` is the first failed check (unknown_table, malformed, no_event_id, bad_type), or ok.
    ``bad_columns`` lists the mismatched columns of a bad_type line, ``event_timestamp`` is set only
    for ok lines, and ``destination`` is the target table. Keys are case-sensitive, undeclared keys
    are ignored, and a duplicate key makes a line malformed.
    """
    table = col("table_name")
    status = col("status")
    event_id = col("fields")["event_id"]
    status_expr = (
        when(table.isNull() | ~table.isin(*EVENT_TABLES), "unknown_table")
        .when(isnull("fields"), "malformed")
        .when(event_id.isNull() | is_variant_null(event_id), "no_event_id")
        .when(size("misfits") > 0, "bad_type")
        .otherwise("ok")
    )
    event_time = col("fields")["event_timestamp"].cast("timestamp")
    return (
        feed.withColumn("fields", parse_json_object(col("payload")))
        .withColumn(
            "misfits", sort_array(map_keys(map_filter("fields", _is_type_mismatch)))
        )
        .withColumn("status", status_expr)
        .select(
            *feed.columns,
            status,
            when(status == "bad_type", array_join("misfits", ",")).alias("bad_columns"),
            when(status == "ok", event_time).alias("event_timestamp"),
            when(status == "ok", table).otherwise(QUARANTINE).alias("destination"),
        )
    )


def is_declared(key: Column, data_type: DataType | None = None) -> Column:
    """Check whether the line's table schema declares ``key``, with type ``data_type`` if given."""
    columns = [
        f"{table}.{column.name}"
        for table, schema in EVENT_SCHEMAS.items()
        for column in schema
        if data_type in (None, column.dataType)
    ]
    return concat_ws(".", "table_name", key).isin(columns)


def select_destination_rows(lines: DataFrame, destination: str) -> DataFrame:
    """Select the validated lines routed to ``destination`` and convert them to its schema.

    Event tables get typed events with their join key and ``line_id``. The quarantine gets the raw
    lines with the rejection reason. Materialize ``lines`` first, or each call reruns validation.
    """
    routed_lines = lines.filter(col("destination") == destination)
    landed_day = utc_date("landed_at").alias(LANDED_DAY)
    if destination == QUARANTINE:
        return routed_lines.select(
            *SCHEMAS[FEED].names, "status", "bad_columns", landed_day
        )
    event = from_json("payload", EVENT_SCHEMAS[destination]).alias("event")
    parsed = routed_lines.select(event, "line_id", landed_day).select(
        "event.*", "line_id", LANDED_DAY
    )
    return parsed.select("*", join_key())


def feed_validate_load(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load a batch into six typed tables and a quarantine; return each line's validation result.

    Tables are partitioned by landing date. Lines that were already loaded are skipped.
    """
    warehouse = open_warehouse(spark, output)
    lines = Scratch(spark).stage(
        validate_lines(read_validated(spark, source, FEED)), "destination"
    )

    def load(destination: str) -> None:
        table = warehouse.table(LANDED, destination, partition_by=LANDED_DAY)
        insert_new(table, select_destination_rows(lines, destination), ["line_id"])

    run_concurrently(spark, load, DESTINATIONS)
    return lines.select("line_id", "status", "bad_columns", "event_timestamp")


def _is_type_mismatch(key: Column, value: Column) -> Column:
    """Check whether the line's table declares ``key`` with a type incompatible with ``value``."""
    type_counts = Counter(
        column.dataType for schema in EVENT_SCHEMAS.values() for column in schema
    )
    is_mismatch = when(is_variant_null(value), False)
    for column_type, _ in type_counts.most_common():
        is_compatible = fits_type(column_type, col("payload"), key, value)
        is_mismatch = is_mismatch.when(is_declared(key, column_type), ~is_compatible)
    return is_mismatch.otherwise(False)
