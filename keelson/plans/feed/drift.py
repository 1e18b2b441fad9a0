"""Schema drift detection between the feed and the declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from keelson.functions.json_values import json_kind, parse_json_object
from keelson.plans.feed.validation import is_declared
from keelson.sources.inputs import Source, read_table
from keelson.sources.schemas import EVENT_TABLES, FEED


def feed_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report the line count and first line ID for each table, top-level key and JSON value type.

    ``declared`` is false for keys that are not in the table's schema. Every line that targets an
    event table and contains a single JSON object is counted, even if it fails validation.
    """
    exploded_fields = explode(parse_json_object(col("payload"))).alias(
        "json_key", "value"
    )
    return (
        read_table(spark, source, FEED)
        .filter(col("table_name").isin(*EVENT_TABLES))
        .select("table_name", "line_id", exploded_fields)
        .groupBy("table_name", "json_key", json_kind(col("value")).alias("json_kind"))
        .agg(
            is_declared(col("json_key")).alias("declared"),
            count("*").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
        )
    )
