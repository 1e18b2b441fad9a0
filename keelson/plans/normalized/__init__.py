"""Dimension and entity tables extracted from denormalized event attributes."""

from keelson.plans.normalized.battles import battle_normalize
from keelson.plans.normalized.normal_form import warehouse_normal_form
from keelson.plans.normalized.players import (
    player_demographics,
    player_history_dimension,
)
from keelson.plans.normalized.ships import ship_dimension

__all__ = [
    "battle_normalize",
    "player_demographics",
    "player_history_dimension",
    "ship_dimension",
    "warehouse_normal_form",
]
