"""Pseudonymized export for external analysts, with PII columns dropped and IDs tokenized."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, unhex

from keelson.operators.events import union_by_name
from keelson.sources.inputs import Source, read_all_validated
from keelson.sources.schemas import WAREHOUSE_COLUMNS
from keelson.sources.warehouse import EXPORT, Output, open_warehouse

# Passing the secret in this environment variable keeps it off the command line.
SECRET_ENV_VAR = "KEELSON_EXPORT_SECRET"

# Personally identifying warehouse columns to drop, and ID columns to replace with tokens.
PII_COLUMNS = """
    email user_name birth_year user_ingame_id user_geo_location android_registration_id
    platform_purchase_key
""".split()
TOKEN_COLUMNS = {
    "user_id": "user_token",
    "session_id": "session_token",
    "device_id": "device_token",
}

# SHA-256's block size in bytes, and the inner and outer padding of RFC 2104.
_BLOCK_BYTES, _PADS = 64, (0x36, 0x5C)


def hmac_token(column: str, secret: str) -> Column:
    """Return the HMAC-SHA-256 of a string column as lowercase hex. Nulls stay null."""
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    inner_key, outer_key = (
        lit(bytes(b ^ pad for b in key.ljust(_BLOCK_BYTES, b"\0"))) for pad in _PADS
    )
    inner_digest = unhex(sha2(concat(inner_key, col(column).cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)


def pseudonymous_export(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    secret: str | None = None,
) -> DataFrame:
    """Overwrite the six export tables and return a listing of the exported rows and their tokens.

    For a given secret, tokens are deterministic across tables and runs, which preserves joins and
    distinct counts. The secret defaults to the KEELSON_EXPORT_SECRET environment variable. It is
    not written to the export, but can be recovered from Spark's query plans, so keep event logs
    private.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(f"Give a secret for the tokens, or set {SECRET_ENV_VAR}")

    def tokenize_if_id(name: str) -> Column:
        return (
            hmac_token(name, secret).alias(TOKEN_COLUMNS[name])
            if name in TOKEN_COLUMNS
            else col(name)
        )

    tables = {
        name: df.select(*map(tokenize_if_id, df.drop(*PII_COLUMNS).columns))
        for name, df in read_all_validated(
            spark, source, columns=WAREHOUSE_COLUMNS
        ).items()
    }
    exported_events = union_by_name(
        df.withColumns(
            {"table_name": lit(name), "event_id": col("event_id").cast("string")}
        )
        for name, df in open_warehouse(spark, output).store_all(EXPORT, tables).items()
    )
    return exported_events.select(
        "table_name", "event_id", "event_timestamp", *TOKEN_COLUMNS.values()
    )
