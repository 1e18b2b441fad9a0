"""The daily refresh and its layers: raw, warehouse, star schema and KPI views."""

from keelson.plans.layers.deduplicate import event_tables_dedup
from keelson.plans.layers.from_stored import layer_build_from_stored
from keelson.plans.layers.raw import raw_layer_load
from keelson.plans.layers.refresh import daily_refresh, daily_refresh_resume
from keelson.plans.layers.slim import user_table_replace_in_place, warehouse_layer_build
from keelson.plans.layers.star import (
    battle_dimension,
    login_dimension,
    new_user_dimension,
    purchase_dimension,
    session_dimension,
    ship_transaction_dimension,
    star_fact,
    user_dimension,
)
from keelson.plans.layers.views import kpi_layer_publish, kpi_views_live

__all__ = [
    "battle_dimension",
    "daily_refresh",
    "daily_refresh_resume",
    "event_tables_dedup",
    "kpi_layer_publish",
    "kpi_views_live",
    "layer_build_from_stored",
    "login_dimension",
    "new_user_dimension",
    "purchase_dimension",
    "raw_layer_load",
    "session_dimension",
    "ship_transaction_dimension",
    "star_fact",
    "user_dimension",
    "user_table_replace_in_place",
    "warehouse_layer_build",
]
