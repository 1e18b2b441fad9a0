"""Declared telemetry schemas and the columns retained in the warehouse layer.

Each event table consists of the common event envelope, optional column groups added by its
producer, and its own payload. Columns without an explicit type default to string.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SESSIONS = "session_started"
REGISTRATIONS = "new_user"
LOGINS = "login_attempt"
BATTLES = "multiplayer_battle"
PURCHASES = "in_app_purchase"
SHIP_TRANSACTIONS = "ship_transaction"
FEED = "landing_feed"

# When the collector received an event, and when GDPR erasure was granted for its account.
COLLECTED_AT = "collect_inserted_timestamp"
ERASED_AT = "gdpr_processed_ts"

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "money": DecimalType(18, 2),
}


def _parse_schema(*groups: str) -> StructType:
    columns = (column.partition(":") for group in groups for column in group.split())
    fields = [
        StructField(name, _TYPES[type_name or "string"])
        for name, _, type_name in columns
    ]
    return StructType(fields)


_ENVELOPE = """
    event_uuid event_timestamp:timestamp user_id session_id platform store client_version
    server_version user_region user_geo user_type user_ingame_id user_level:bigint user_clan_id
    user_clan_level:bigint
"""
# Events sent by the game client. Purchases come from the store's server and have a string ID.
_CLIENT_EVENT = f"""
    event_id:bigint {_ENVELOPE} main_event_id:bigint ms_since_last_event:double sdk_version
    user_server user_score:bigint user_xp:bigint
"""
_SPENDING = "user_is_spender:boolean user_is_premium:boolean"
_COLLECTED = f"{COLLECTED_AT}:timestamp"
_ERASURE = f"{ERASED_AT}:timestamp"
_PLAYER_STATUS = "player_type user_ltv:bigint"
_SHIP = """
    ship_id ship_name ship_nation ship_type ship_tier:bigint ship_premium:boolean
    ship_limited:bigint
"""

_SESSION = (
    "player_type device_id apps_flyer_id android_registration_id user_geo_location"
)
_REGISTRATION = """
    apps_flyer_id birth_year:timestamp email gender user_name user_country campaign_instance
"""
_LOGIN = """
    device_id login_attempt_id login_successful:boolean login_authentication_platform
    server_cluster row_number:bigint sc_balance:bigint hc_balance:bigint free_xp_balance:bigint
    league_rating_balance:bigint
"""
_BATTLE = """
    multiplayer_battle_id multiplayer_battle_mode multiplayer_battle_type multiplayer_battle_team
    team_id map_id map_name challenge_id_1 challenge_id_2 challenge_id_3 ranked_devision
    ranked_season_id title_used portrait_name clan_id clan_name clan_level:bigint clan_rank:bigint
"""
_SHIP_RATINGS = """
    ship_elite:boolean ship_anti_air:bigint ship_concealment:bigint ship_guns:bigint
    ship_mobility:bigint ship_survivability:bigint ship_torpedo:bigint
    ship_carrier_air_group:bigint
"""
_SHIP_UPGRADES = """
    ship_air_defense_level:bigint ship_defense_level:bigint ship_fire_control_level:bigint
    ship_hull_level:bigint ship_main_guns_level:bigint ship_secondary_guns_level:bigint
    ship_torpedoes_level:bigint ship_bomber_level:bigint ship_fighters_level:bigint
    ship_torpedobombers_level:bigint
"""
_SHIP_FITTINGS = """
    ship_camouflage_id ship_camouflage_name ship_elite_attribute_id ship_elite_attribute_name
    ship_consumable_1 ship_consumable_2 ship_boost_1 ship_boost_2 ship_equipment_1
    ship_equipment_2 ship_equipment_3 ship_supply_1 ship_supply_2 ship_supply_3 ship_skill_name
    ship_skill1_name ship_skill2_name ship_skill3_name
"""
# Columns populated only by legacy clients.
_BATTLE_DEPRECATED = """
    ship_torpedo_bombers_level:bigint ship_hull__level:bigint ship_equipment_1_1:bigint
    ship_equipment_2_1:bigint ship_equipment_3_1:bigint user_server_1:bigint
"""
_PURCHASE = """
    in_app_purchase_id platform_purchase_key usd_cost:money real_currency_amount:money
    real_currency_type payment_country is_sandbox:boolean validated:boolean is_freetrial
    product_name iap_id alias pre_set_item_id item_ids hc_product_value:bigint
    hc_product_value_bonus:bigint gold_amount:bigint silver_amount:bigint free_xp_amount:bigint
"""
_SHIP_TRANSACTION = """
    transaction_id sc_amount:bigint hc_amount:bigint free_xp_amount:bigint
    ranked_coin_amount:bigint reason reason_extra is_free_gift:boolean in_app_purchase_id
"""

EVENT_SCHEMAS = {
    SESSIONS: _parse_schema(_CLIENT_EVENT, _SPENDING, _COLLECTED, _ERASURE, _SESSION),
    REGISTRATIONS: _parse_schema(_CLIENT_EVENT, _COLLECTED, _ERASURE, _REGISTRATION),
    LOGINS: _parse_schema(_CLIENT_EVENT, _SPENDING, _ERASURE, _PLAYER_STATUS, _LOGIN),
    BATTLES: _parse_schema(
        _CLIENT_EVENT,
        _SPENDING,
        _COLLECTED,
        _PLAYER_STATUS,
        _BATTLE,
        _SHIP,
        _SHIP_RATINGS,
        _SHIP_UPGRADES,
        _SHIP_FITTINGS,
        _BATTLE_DEPRECATED,
    ),
    PURCHASES: _parse_schema("event_id", _ENVELOPE, _SPENDING, _PURCHASE),
    SHIP_TRANSACTIONS: _parse_schema(
        _CLIENT_EVENT,
        _SPENDING,
        _COLLECTED,
        _ERASURE,
        _PLAYER_STATUS,
        _SHIP,
        _SHIP_TRANSACTION,
    ),
}
EVENT_TABLES = tuple(EVENT_SCHEMAS)

SCHEMAS = {
    **EVENT_SCHEMAS,
    FEED: _parse_schema("line_id:bigint landed_at:timestamp table_name payload"),
}

# Columns of each table retained in the warehouse layer, in addition to the derived join key.
WAREHOUSE_COLUMNS = {
    SESSIONS: """
        android_registration_id event_id event_timestamp event_uuid session_id user_id
        user_geo_location user_is_spender device_id server_version client_version
    """.split(),
    REGISTRATIONS: """
        birth_year email event_timestamp event_uuid event_id gender user_country user_id user_level
        user_name user_score user_server user_xp user_region user_geo user_clan_id user_type
        user_clan_level user_ingame_id session_id
    """.split(),
    LOGINS: """
        event_id event_timestamp event_uuid login_authentication_platform login_successful platform
        sdk_version server_cluster row_number device_id login_attempt_id server_version
        client_version user_id session_id
    """.split(),
    BATTLES: """
        event_id event_timestamp event_uuid map_id map_name multiplayer_battle_id
        multiplayer_battle_mode multiplayer_battle_team multiplayer_battle_type challenge_id_1
        challenge_id_2 challenge_id_3 team_id user_id session_id
    """.split(),
    PURCHASES: """
        event_timestamp hc_product_value hc_product_value_bonus event_id in_app_purchase_id
        is_sandbox payment_country platform platform_purchase_key product_name real_currency_amount
        real_currency_type usd_cost free_xp_amount silver_amount gold_amount is_freetrial user_id
        session_id
    """.split(),
    SHIP_TRANSACTIONS: """
        event_id event_timestamp event_uuid sc_amount session_id ship_id ship_name ship_nation
        ship_premium ship_tier ship_type transaction_id user_id is_free_gift ship_limited
    """.split(),
}


def get_tables_with_column(column: str) -> list[str]:
    """Return the names of the event tables whose schema includes ``column``."""
    return [name for name, schema in EVENT_SCHEMAS.items() if column in schema.names]
