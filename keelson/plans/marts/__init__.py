"""Data marts: small summary tables with additive measures for dashboards."""

from keelson.plans.marts.export import pseudonymous_export
from keelson.plans.marts.kpi_history import (
    calendar_kpis_by_segment,
    kpi_history_backfill,
)
from keelson.plans.marts.sessions import session_summary_fact
from keelson.plans.marts.users import player_profile, user_day_rollup

__all__ = [
    "calendar_kpis_by_segment",
    "kpi_history_backfill",
    "player_profile",
    "pseudonymous_export",
    "session_summary_fact",
    "user_day_rollup",
]
