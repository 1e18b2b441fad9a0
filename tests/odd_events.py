"""Synthetic telemetry covering the edge cases that the schemas allow.

Values are drawn from small sets so that ties, duplicates, join key collisions and events on day or
window boundaries are frequent. The data is skewed: one account has a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from keelson.sources.schemas import (
    BATTLES,
    COLLECTED_AT,
    ERASED_AT,
    EVENT_SCHEMAS,
    FEED,
    LOGINS,
    PURCHASES,
    REGISTRATIONS,
    SESSIONS,
    SHIP_TRANSACTIONS,
)
from tests.support import parse_utc

ROW_COUNTS = {
    SESSIONS: 160,
    REGISTRATIONS: 30,
    LOGINS: 600,
    BATTLES: 260,
    PURCHASES: 100,
    SHIP_TRANSACTIONS: 130,
}

# "\uff21" sorts before the ship emoji (U+1F6A2) by code point, but after it in UTF-16.
TEXTS = ["a", "A", "a ", " a", "", "  ", "é", "e\u0301", "ß", "\uff21", "🚢", None]
USERS = ["3"] * 12 + ["23", "23", "123", "3 ", "", "\uff21", "🚢", None, None]
USERS += [f"u{number}" for number in range(15)]
DAYS = """1969-12-31 2023-11-26 2023-12-04 2023-12-30 2023-12-31 2024-01-01 2024-01-12 2024-01-16
    2024-01-17 2024-01-22 2024-01-23 2024-01-26 2024-01-27 2024-01-28 2024-01-29 2024-01-30
    2024-01-31 2024-02-09""".split()
TIMES = """00:00:00 00:00:00 00:04:59.999999 00:05:00 00:30:00 01:00:00.000001 12:00:00 23:30:00
    23:55:00 23:59:59.999999""".split()
DELAYS = [
    timedelta(hours=hours, microseconds=us) for hours in (0, 1, 24) for us in (-1, 0, 1)
]

VALUES_BY_COLUMN = {
    "user_id": USERS,
    "session_id": ["1", "12", "12", "", "s", "t", None],
    "device_id": ["", None] * 200 + [f"d{number}" for number in range(40)],
    "multiplayer_battle_id": ["big"] * 15
    + [None, ""]
    + [f"b{number}" for number in range(25)],
    "multiplayer_battle_team": ["red", "red", "blue", "blue", "", None],
    "multiplayer_battle_mode": ["random", "ranked", None],
    "login_successful": [False, False, False, True, None],
    "platform": ["ios", "IOS", None],
    "user_region": ["eu", "", None],
    "user_clan_id": ["c1", "c1", "", None],
    "user_type": ["player", "player", "tester", None],
    "gender": ["F", "female", " m", "Male", "non-binary", "unknown", "", None],
    "email": ["A@Mail.example ", "a@b@post.example", "nobody", "a@", None],
    "payment_country": ["de", " DE", "De ", "DE", "ß", "é", "", "  ", None],
}
VALUES_BY_TYPE = {
    StringType(): TEXTS,
    LongType(): [-7, -1, -1, 0, 1, 2**40, None],
    DoubleType(): [0.5, -2.0, None],
    BooleanType(): [True, False, None],
    TimestampType(): [parse_utc("1970-01-01"), parse_utc("1999-01-01"), None],
    DecimalType(18, 2): [
        *map(Decimal, ["0.01", "0.05", "4.99", "-4.99", "0", "99.95"]),
        None,
    ],
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the six event tables and the feed, keyed by table name."""
    rng = random.Random(seed)
    tables = {table_name: _make_events(rng, table_name) for table_name in ROW_COUNTS}
    return tables | {
        FEED: [_make_feed_line(rng, line_number, tables) for line_number in range(150)]
    }


def _make_events(rng: random.Random, table_name: str) -> list[dict]:
    rows = []
    for event_id in rng.sample(range(-20, 2000), ROW_COUNTS[table_name]):
        row = {
            field.name: rng.choice(
                VALUES_BY_COLUMN.get(field.name) or VALUES_BY_TYPE[field.dataType]
            )
            for field in EVENT_SCHEMAS[table_name]
        }
        event_time = parse_utc(f"{rng.choice(DAYS)} {rng.choice(TIMES)}")
        row["event_id"] = str(event_id) if table_name == PURCHASES else event_id
        row["event_uuid"] = rng.choice(
            [None, str(rng.randrange(30)), f"uuid-{event_id}"]
        )
        row["event_timestamp"] = event_time if rng.random() > 0.08 else None
        if COLLECTED_AT in row:
            row[COLLECTED_AT] = (
                event_time + rng.choice(DELAYS) if rng.random() > 0.1 else None
            )
        if ERASED_AT in row:
            is_erased = row["user_id"] in ("u1", "", None) and rng.random() < 0.2
            row[ERASED_AT] = event_time if is_erased else None
        rows += [row] * rng.choice([1, 1, 1, 1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _make_feed_line(
    rng: random.Random, line_number: int, tables: dict[str, list[dict]]
) -> dict:
    table_name = rng.choice([*ROW_COUNTS, PURCHASES, PURCHASES])
    event = dict(rng.choice(tables[table_name]))
    existing_id = rng.choice(tables[table_name][:8])["event_id"]
    event["event_id"] = rng.choice(
        [existing_id, type(existing_id)(3000 + rng.randrange(8))]
    )
    event.pop(rng.choice(list(event)))
    schema_violations = [
        {"event_id": None},
        {"user_level": "7", "user_id": 3},
        {"Platform": [1]},
        {"x": {}},
    ]
    event |= rng.choice([{}] * 8 + schema_violations)
    payload = json.dumps(event, default=_json_value)
    return {
        "line_id": line_number * 37 % 151,
        "landed_at": parse_utc(f"{rng.choice(DAYS[-3:])} {rng.choice(TIMES)}"),
        "table_name": rng.choice([table_name] * 15 + [table_name.upper(), None]),
        "payload": rng.choice(
            [payload] * 20 + [payload[:-5], f"[{payload}]", "", None]
        ),
    }


def _json_value(value: datetime | Decimal) -> str | float:
    return (
        f"{value:%Y-%m-%dT%H:%M:%S.%fZ}"
        if isinstance(value, datetime)
        else float(value)
    )
