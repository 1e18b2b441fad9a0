"""Normalization of the six wide event tables into entity and narrow event tables, close to 3NF.

Events repeat the attributes of their user, device, clan, ship, map and product, and the values can
differ between events: ships are renamed and devices change owners. Each entity therefore gets two
tables. ``<entity>`` has one row per id with its latest known attributes. ``<entity>_variant`` has
every observed combination of attributes. Events reference their variant, so the split is lossless.

A variant's surrogate key is a hash of its values, so events can be rewritten without a join and
keys are deterministic across runs.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from keelson.functions.columns import constant_map
from keelson.functions.keys import content_hash
from keelson.operators.counts import totals_by_table
from keelson.operators.events import latest_values, union_by_name, deduplicate_events
from keelson.operators.skew import HotKeys
from keelson.sources.inputs import Source, read_all_validated
from keelson.sources.schemas import EVENT_SCHEMAS, get_tables_with_column
from keelson.sources.warehouse import NORMALIZED, Output, open_warehouse


class Entity(NamedTuple):
    """An entity referenced by events, defined by its name, key column and attribute columns."""

    name: str
    key: str
    attributes: list[str]

    @property
    def variant(self) -> str:
        """The name of the variant table and of the foreign key column that references it."""
        return f"{self.name}_variant"

    def attributes_in(self, table: str) -> list[str]:
        """Return the attributes present in the schema of the event table ``table``."""
        return [name for name in self.attributes if name in EVENT_SCHEMAS[table].names]

    def variant_in(self, table: str) -> Column:
        """Return the variant's hash key for a row of the event table ``table``."""
        available = self.attributes_in(table)
        values = (name if name in available else lit(None) for name in self.attributes)
        return content_hash([self.key, *values]).alias(self.variant)


ENTITIES = (
    Entity(
        "user",
        "user_id",
        """user_ingame_id user_type user_region user_geo user_geo_location user_server user_name
        user_country email gender birth_year apps_flyer_id campaign_instance""".split(),
    ),
    Entity("device", "device_id", "platform store android_registration_id".split()),
    Entity(
        "clan", "user_clan_id", "user_clan_level clan_id clan_name clan_level".split()
    ),
    Entity(
        "ship",
        "ship_id",
        """ship_name ship_nation ship_type ship_tier ship_premium ship_limited ship_anti_air
        ship_concealment ship_guns ship_mobility ship_survivability ship_torpedo
        ship_carrier_air_group""".split(),
    ),
    Entity("map", "map_id", ["map_name"]),
    Entity(
        "product",
        "iap_id",
        """product_name alias pre_set_item_id hc_product_value hc_product_value_bonus gold_amount
        silver_amount free_xp_amount""".split(),
    ),
)


def warehouse_normal_form(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the entity, variant and event tables, and return each table's primary key and size."""
    warehouse = open_warehouse(spark, output)
    event_tables = read_all_validated(spark, source)
    stored_tables = warehouse.store_all(
        NORMALIZED,
        {name: _normalize_events(df, name) for name, df in event_tables.items()}
        | {
            entity.variant: _build_entity_variants(event_tables, entity)
            for entity in ENTITIES
        },
    )
    stored_tables |= warehouse.store_all(
        NORMALIZED,
        {
            entity.name: _get_latest_attributes(stored_tables[entity.variant], entity)
            for entity in ENTITIES
        },
    )

    primary_keys = dict.fromkeys(event_tables, "event_id")
    for entity in ENTITIES:
        primary_keys |= {
            entity.name: entity.key,
            entity.variant: f"{entity.key},{entity.variant}",
        }
    column_counts = {name: len(df.columns) for name, df in stored_tables.items()}
    table_name = col("table_name")
    return totals_by_table(stored_tables).select(
        table_name,
        constant_map(primary_keys)[table_name].alias("primary_key"),
        constant_map(column_counts)[table_name].alias("column_count"),
        "row_count",
    )


def denormalize_events(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Reconstruct the deduplicated wide event table ``name`` from the normalized tables."""
    events_df = tables[name]
    for entity in _get_table_entities(name):
        # Events with a null id also have a variant. Coalesce the id, as null join keys never match.
        entity_id = coalesce(entity.key, lit("")).alias("_id")
        variants_df = tables[entity.variant].select(
            entity_id, entity.variant, *entity.attributes_in(name)
        )
        join_keys = ["_id", entity.variant]
        hot_keys = HotKeys(tables[name].select(entity_id, entity.variant), join_keys)
        events_df = hot_keys.join(events_df.select("*", entity_id), variants_df).drop(
            *join_keys
        )
    return events_df.selectExpr(*EVENT_SCHEMAS[name].names)


def _get_table_entities(table: str) -> list[Entity]:
    return [
        entity for entity in ENTITIES if table in get_tables_with_column(entity.key)
    ]


def _normalize_events(events_df: DataFrame, table: str) -> DataFrame:
    entities = _get_table_entities(table)
    attribute_columns = [name for entity in entities for name in entity.attributes]
    keyed_df = events_df.select("*", *(entity.variant_in(table) for entity in entities))
    return deduplicate_events(keyed_df.drop(*attribute_columns))


def _build_entity_variants(
    event_tables: Mapping[str, DataFrame], entity: Entity
) -> DataFrame:
    events_df = union_by_name(
        event_tables[table].select(
            entity.key,
            entity.variant_in(table),
            *entity.attributes_in(table),
            "event_timestamp",
        )
        for table in get_tables_with_column(entity.key)
    )
    return events_df.groupBy(entity.key, entity.variant, *entity.attributes).agg(
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )


def _get_latest_attributes(variants_df: DataFrame, entity: Entity) -> DataFrame:
    return (
        variants_df.filter(isnotnull(entity.key))
        .groupBy(entity.key)
        .agg(*latest_values(entity.attributes, struct("last_seen", entity.variant)))
    )
