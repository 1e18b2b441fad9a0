"""Structured Streaming jobs that update tables incrementally as event files arrive.

Each job processes all available data and returns its table, or keeps running at the trigger
interval ``every`` if given. When restarted with the same output, it resumes from its checkpoint.
"""

from keelson.streaming.battles import stream_battle_ingest, stream_play_periods
from keelson.streaming.feed import stream_feed_to_raw
from keelson.streaming.logins import stream_login_failure_alerts
from keelson.streaming.purchases import (
    stream_hourly_revenue,
    stream_payer_totals,
    stream_session_purchases,
)
from keelson.streaming.sessions import stream_daily_active_users

__all__ = [
    "stream_battle_ingest",
    "stream_daily_active_users",
    "stream_feed_to_raw",
    "stream_hourly_revenue",
    "stream_login_failure_alerts",
    "stream_payer_totals",
    "stream_play_periods",
    "stream_session_purchases",
]
