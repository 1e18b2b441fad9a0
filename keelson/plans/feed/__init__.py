"""Jobs that validate and load the JSON Lines feed and merge its corrections."""

from keelson.plans.feed.drift import feed_schema_drift
from keelson.plans.feed.purchases import purchase_upsert
from keelson.plans.feed.restatement import kpi_restatement
from keelson.plans.feed.validation import feed_validate_load

__all__ = [
    "feed_schema_drift",
    "feed_validate_load",
    "kpi_restatement",
    "purchase_upsert",
]
