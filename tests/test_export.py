"""Tests that the pseudonymous export contains correct HMAC tokens and no PII."""

import hmac

import pytest

from keelson.plans.marts import pseudonymous_export
from keelson.plans.marts.export import PII_COLUMNS, TOKEN_COLUMNS, hmac_token
from keelson.sources.schemas import EVENT_TABLES, WAREHOUSE_COLUMNS
from keelson.sources.warehouse import EXPORT
from tests.support import make_df, sort_rows, query_duckdb, collect_sorted

pytestmark = pytest.mark.concurrent

# Dummy secrets, used only in tests.
SECRETS = ["k", "é" * 32, "long " * 20]


def compute_expected_token(text, secret):
    return (
        None
        if text is None
        else hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()
    )


@pytest.mark.parametrize("secret", SECRETS)
def test_token_matches_hmac_for_any_secret_length(spark, secret):
    raw_ids = [None, "", "a", "A", "a ", "é", "é", "x" * 500]

    result_df = make_df(spark, zip(raw_ids), "id string").select(
        "id", hmac_token("id", secret)
    )

    assert result_df.collect() == [
        (raw_id, compute_expected_token(raw_id, secret)) for raw_id in raw_ids
    ]


@pytest.mark.parametrize("events", ["odd", "empty"])
def test_exports_all_rows_without_pii_columns(spark, sources, warehouse, events):
    pseudonymous_export(spark, sources["sample"], warehouse.root.path, SECRETS[1])

    result_df = pseudonymous_export(spark, sources[events], warehouse, SECRETS[0])

    expected_rows = []
    for name in EVENT_TABLES:
        id_columns = ", ".join(
            c if c in WAREHOUSE_COLUMNS[name] else "NULL" for c in TOKEN_COLUMNS
        )
        sql = f"SELECT event_id::VARCHAR, event_timestamp, {id_columns} FROM {name}"
        for event_id, event_time, *raw_ids in query_duckdb(sources[events], sql):
            expected_rows.append(
                (
                    name,
                    event_id,
                    event_time,
                    *(compute_expected_token(raw_id, SECRETS[0]) for raw_id in raw_ids),
                )
            )
        expected_columns = [
            TOKEN_COLUMNS.get(c, c)
            for c in WAREHOUSE_COLUMNS[name]
            if c not in PII_COLUMNS
        ]
        assert warehouse.table(EXPORT, name).read().columns == expected_columns
    assert collect_sorted(result_df) == sort_rows(expected_rows)
