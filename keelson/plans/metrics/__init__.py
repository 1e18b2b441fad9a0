"""Counterparts of the KPIs, computed from deduplicated events attributed to their event date."""

from keelson.plans.metrics.battles import battles_since_registration, user_battles_daily
from keelson.plans.metrics.first_purchase import (
    battles_before_first_purchase,
    days_to_first_purchase,
    logins_before_first_purchase,
)
from keelson.plans.metrics.revenue import (
    booked_revenue,
    net_revenue_daily,
    user_revenue_totals,
)
from keelson.plans.metrics.ships import ship_popularity_daily
from keelson.plans.metrics.users import (
    new_user_conversion,
    new_user_retention,
    registrations_per_period,
    unregistered_spenders,
)

__all__ = [
    "battles_before_first_purchase",
    "battles_since_registration",
    "booked_revenue",
    "days_to_first_purchase",
    "logins_before_first_purchase",
    "net_revenue_daily",
    "new_user_conversion",
    "new_user_retention",
    "registrations_per_period",
    "ship_popularity_daily",
    "unregistered_spenders",
    "user_battles_daily",
    "user_revenue_totals",
]
