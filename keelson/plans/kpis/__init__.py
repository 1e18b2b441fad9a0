"""KPIs matching the published view definitions, computed directly from the event tables.

They are defined on the wide fact table, where join fan-out repeats a purchase or battle for every
combination of other events in its session. ``keelson.plans.metrics`` counts each event only once.
"""

from keelson.plans.kpis.battles import (
    battle_participation_active,
    new_user_battle_count,
)
from keelson.plans.kpis.first_purchase import (
    battle_amount_reg_to_purchase,
    day_amount_reg_to_purchase,
    login_amount_reg_to_purchase,
)
from keelson.plans.kpis.overview import general_kpis
from keelson.plans.kpis.revenue import (
    arpu,
    arrpu,
    average_rev_per_user,
    fact_revenue,
    period_rev_per_user,
)
from keelson.plans.kpis.ships import daily_ship_table, user_ship_table
from keelson.plans.kpis.users import (
    active_users,
    new_users,
    retention_rates,
    seven_day_conversion_rate,
    spenders,
)

__all__ = [
    "active_users",
    "arpu",
    "arrpu",
    "average_rev_per_user",
    "battle_amount_reg_to_purchase",
    "battle_participation_active",
    "daily_ship_table",
    "day_amount_reg_to_purchase",
    "fact_revenue",
    "general_kpis",
    "login_amount_reg_to_purchase",
    "new_user_battle_count",
    "new_users",
    "period_rev_per_user",
    "retention_rates",
    "seven_day_conversion_rate",
    "spenders",
    "user_ship_table",
]
