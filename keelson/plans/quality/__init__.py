"""Data quality audits for the event tables and the star schema built from them."""

from keelson.plans.quality.columns import raw_column_profile
from keelson.plans.quality.joins import (
    fact_fanout_audit,
    join_key_collisions,
    orphan_events,
)
from keelson.plans.quality.lateness import late_arrival_report
from keelson.plans.quality.purchases import receipt_reuse_audit, spender_flag_audit
from keelson.plans.quality.reconciliation import layer_reconciliation
from keelson.plans.quality.volume import event_volume_monitor

__all__ = [
    "event_volume_monitor",
    "fact_fanout_audit",
    "join_key_collisions",
    "late_arrival_report",
    "layer_reconciliation",
    "orphan_events",
    "raw_column_profile",
    "receipt_reuse_audit",
    "spender_flag_audit",
]
