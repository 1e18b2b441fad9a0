"""Analyses of players, spending and ships."""

from keelson.plans.analysis.acquisition import (
    campaign_revenue_per_user,
    cohort_retention,
    onboarding_funnel,
)
from keelson.plans.analysis.economy import currency_flow_daily
from keelson.plans.analysis.estimates import (
    approx_active_users,
    approx_heavy_players,
    approx_spend_quantiles,
)
from keelson.plans.analysis.fleet import (
    ship_holdings_daily,
    ship_usage_by_mode,
    ships_bought_together,
)
from keelson.plans.analysis.lifecycle import level_dropoff, weekly_user_lifecycle
from keelson.plans.analysis.networks import linked_accounts, teammate_influence
from keelson.plans.analysis.play import matchmaking_balance, session_event_flow
from keelson.plans.analysis.service import login_health, peak_concurrent_sessions
from keelson.plans.analysis.spending import (
    last_battle_before_purchase,
    product_sales,
    top_spenders_by_country,
)

__all__ = [
    "approx_active_users",
    "approx_heavy_players",
    "approx_spend_quantiles",
    "campaign_revenue_per_user",
    "cohort_retention",
    "currency_flow_daily",
    "last_battle_before_purchase",
    "level_dropoff",
    "linked_accounts",
    "login_health",
    "matchmaking_balance",
    "onboarding_funnel",
    "peak_concurrent_sessions",
    "product_sales",
    "session_event_flow",
    "ship_holdings_daily",
    "ship_usage_by_mode",
    "ships_bought_together",
    "teammate_influence",
    "top_spenders_by_country",
    "weekly_user_lifecycle",
]
