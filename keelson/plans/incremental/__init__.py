"""Jobs that update stored tables incrementally instead of rebuilding them."""

from keelson.plans.incremental.battles import battle_incremental_load
from keelson.plans.incremental.delivery import daily_append
from keelson.plans.incremental.erasure import erased_users_purge
from keelson.plans.incremental.fact import fact_incremental_refresh
from keelson.plans.incremental.player_state import player_state_upsert

__all__ = [
    "battle_incremental_load",
    "daily_append",
    "erased_users_purge",
    "fact_incremental_refresh",
    "player_state_upsert",
]
