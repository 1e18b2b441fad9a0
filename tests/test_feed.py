"""Feed lines are validated against their raw payload and loaded or quarantined exactly once."""

from decimal import Decimal

import pytest

from keelson.plans import feed
from keelson.plans.feed.purchases import REJECTED_LINES
from keelson.plans.feed.validation import QUARANTINE
from keelson.sources.schemas import EVENT_SCHEMAS, FEED, PURCHASES, SESSIONS
from keelson.sources.warehouse import INCREMENTAL, LANDED, Warehouse
from tests.support import parse_utc, collect_sorted, write_source

INVALID_VALUE = object()

# The cases below are synthetic, and many are intentionally invalid.
# Each case is (purchase column, raw JSON value, expected loaded value).
VALUE_CASES = [
    ("usd_cost", "4.990", Decimal("4.99")),
    ("usd_cost", "-5", Decimal("-5")),
    ("usd_cost", "499e-2", Decimal("4.99")),
    ("usd_cost", "1.5E+3", Decimal("1500")),
    ("usd_cost", "0e-99", Decimal("0")),
    ("usd_cost", "9999999999999999.99", Decimal("9999999999999999.99")),
    ("usd_cost", "1." + "0" * 60, Decimal("1")),
    ("usd_cost", "null", None),
    ("usd_cost", "4.991", INVALID_VALUE),
    ("usd_cost", "1e-3", INVALID_VALUE),
    ("usd_cost", "1e16", INVALID_VALUE),
    ("usd_cost", "1e999999999999", INVALID_VALUE),
    ("usd_cost", "10000000000000000", INVALID_VALUE),
    ("usd_cost", "1." + "0" * 60 + "1", INVALID_VALUE),
    ("usd_cost", '"4.99"', INVALID_VALUE),
    ("user_level", "-9223372036854775808", -(2**63)),
    ("user_level", "9223372036854775808", INVALID_VALUE),
    ("user_level", "7.0", INVALID_VALUE),
    ("user_level", "7e0", INVALID_VALUE),
    ("user_level", "true", INVALID_VALUE),
    ("validated", "false", False),
    ("validated", "0", INVALID_VALUE),
    ("validated", '"true"', INVALID_VALUE),
    ("platform", r'" \"é\n"', ' "é\n'),
    ("platform", '""', ""),
    ("platform", "7", INVALID_VALUE),
    ("platform", '["ios"]', INVALID_VALUE),
    ("platform", "{}", INVALID_VALUE),
    (
        "event_timestamp",
        '"2024-02-29T23:59:59.999999Z"',
        parse_utc("2024-02-29 23:59:59.999999"),
    ),
    ("event_timestamp", '"1500-01-01T00:00:00.000000Z"', parse_utc("1500-01-01")),
    ("event_timestamp", '"2023-02-29T00:00:00.000000Z"', INVALID_VALUE),
    ("event_timestamp", '"2024-01-30T24:00:00.000000Z"', INVALID_VALUE),
    ("event_timestamp", '"2024-01-30T23:59:60.000000Z"', INVALID_VALUE),
    ("event_timestamp", '"2024-01-30T10:00:00Z"', INVALID_VALUE),
    ("event_timestamp", r'"2024-01-30T10:00:00.000000Z\n"', INVALID_VALUE),
    ("event_timestamp", "1706608800", INVALID_VALUE),
]
# Each case is (table name, payload, expected status, expected bad columns).
LINE_CASES = [
    (SESSIONS, ' {"event_id": 1, "User_Level": "x", "extra": [{}]}\n', "ok", None),
    (
        SESSIONS,
        '{"event_id": 1, "ms_since_last_event": 1e3, "usd_cost": "x"}',
        "ok",
        None,
    ),
    (None, "{", "unknown_table", None),
    (SESSIONS + " ", '{"event_id": 1}', "unknown_table", None),
    (SESSIONS, None, "malformed", None),
    (SESSIONS, "", "malformed", None),
    (SESSIONS, "null", "malformed", None),
    (SESSIONS, '[{"event_id": 1}]', "malformed", None),
    (SESSIONS, '{"event_id": 1', "malformed", None),
    (SESSIONS, '{"event_id": 1,}', "malformed", None),
    (SESSIONS, '{"event_id": 1} x', "malformed", None),
    (SESSIONS, '{"event_id": 1}]', "malformed", None),
    (SESSIONS, '{"event_id": 1}, {"event_id": 2}', "malformed", None),
    (SESSIONS, "{'event_id': 1}", "malformed", None),
    (SESSIONS, '{"event_id": 01}', "malformed", None),
    (SESSIONS, '{"event_id": 1, "ms_since_last_event": NaN}', "malformed", None),
    (SESSIONS, "{}", "no_event_id", None),
    (SESSIONS, '{"EVENT_ID": 1}', "no_event_id", None),
    (SESSIONS, '{"event_id": null, "user_id": 3}', "no_event_id", None),
    (SESSIONS, '{"user_id": 3, "event_id": "1"}', "bad_type", "event_id,user_id"),
]


def make_feed_line(line_id, table_name, payload):
    landed = parse_utc("2024-01-31")
    return {
        "line_id": line_id,
        "landed_at": landed,
        "table_name": table_name,
        "payload": payload,
    }


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    """Write a feed of ``VALUE_CASES`` (line IDs 0, 1, ...) and ``LINE_CASES`` (-1, -2, ...)."""
    lines = [
        make_feed_line(~index, table_name, payload)
        for index, (table_name, payload, *_) in enumerate(LINE_CASES)
    ]
    for index, (column, raw_value, _) in enumerate(VALUE_CASES):
        lines.append(
            make_feed_line(
                index, PURCHASES, f'{{"event_id": "p-1e5", "{column}": {raw_value}}}'
            )
        )
    return write_source(tmp_path_factory.mktemp("delivery"), {FEED: lines})


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    return Warehouse(spark, tmp_path_factory.mktemp("landed"))


@pytest.fixture(scope="module")
def outcomes(spark, delivery, landed):
    return {
        row[0]: row[1:3]
        for row in collect_sorted(feed.feed_validate_load(spark, delivery, landed))
    }


@pytest.mark.parametrize("number", range(len(LINE_CASES)))
def test_line_gets_first_matching_status(outcomes, number):
    assert outcomes[~number] == LINE_CASES[number][2:], LINE_CASES[number]


def test_values_are_loaded_losslessly_or_rejected(outcomes, landed):
    purchases = landed.table(LANDED, PURCHASES).read().toArrow().to_pylist()
    loaded_rows = {row["line_id"]: row for row in purchases}

    for line_id, (column, raw_value, expected) in enumerate(VALUE_CASES):
        if expected is INVALID_VALUE:
            assert outcomes[line_id] == ("bad_type", column), raw_value
            assert line_id not in loaded_rows
        else:
            assert outcomes[line_id] == ("ok", None), raw_value
            assert loaded_rows[line_id][column] == expected, raw_value


def test_quarantine_keeps_rejected_lines_unchanged(outcomes, landed):
    quarantine_df = landed.table(LANDED, QUARANTINE).read().filter("line_id < 0")

    actual = collect_sorted(
        quarantine_df.select("table_name", "payload", "status", "bad_columns")
    )

    assert set(actual) == {case for case in LINE_CASES if case[2] != "ok"}


def test_reloading_a_batch_is_idempotent(spark, outcomes, delivery, landed):
    feed.feed_validate_load(spark, delivery, landed.root.path)

    tables = landed.layer(LANDED)
    stored_ids = [
        line_id
        for df in tables.values()
        for (line_id,) in df.select("line_id").collect()
    ]
    assert sorted(stored_ids) == sorted(outcomes)
    for name, schema in EVENT_SCHEMAS.items():
        assert tables[name].drop("line_id", "landed_day", "join_key").schema == schema


def test_schema_drift_detects_every_json_type(spark, tmp_path):
    values_by_type = {
        "number": ["-0", "2.50", "1e400", "9" * 50],
        "string": ['"null"', '"7"', '""'],
        "boolean": ["false"],
        "null": ["null"],
        "array": ["[]", '[1, "a"]'],
        "object": ["{}", '{"inner": 1}'],
    }
    payloads = [
        f'{{"{json_type}": {value}}}'
        for json_type, values in values_by_type.items()
        for value in values
    ]
    lines = [
        make_feed_line(line_id, SESSIONS, payload)
        for line_id, payload in enumerate(payloads)
    ]

    drift_df = feed.feed_schema_drift(spark, write_source(tmp_path, {FEED: lines}))

    actual = collect_sorted(drift_df.select("json_key", "json_kind", "line_count"))
    assert actual == sorted(
        (json_type, json_type, len(values))
        for json_type, values in values_by_type.items()
    )


def test_upsert_ignores_late_arriving_stale_correction(spark, tmp_path, warehouse):
    def run_upsert(*lines):
        purchases = [
            {
                "event_id": "a",
                "user_id": "ann",
                "event_timestamp": parse_utc("2024-01-05"),
            }
        ]
        source = write_source(
            tmp_path / str(len(lines)), {PURCHASES: purchases, FEED: lines}
        )
        return collect_sorted(
            feed.purchase_upsert(spark, source, warehouse).drop("origin", "validated")
        )

    newer = make_feed_line(9, PURCHASES, '{"event_id": "a", "usd_cost": 2}')
    older = make_feed_line(3, PURCHASES, '{"event_id": "a", "usd_cost": 1}')
    invalid = make_feed_line(12, PURCHASES, '{"event_id": "a", "usd_cost": "free"}')

    assert (
        run_upsert(newer)
        == run_upsert(older, invalid)
        == [("a", None, None, Decimal(2))]
    )
    assert collect_sorted(
        warehouse.table(INCREMENTAL, REJECTED_LINES).read().select("line_id")
    ) == [(12,)]
