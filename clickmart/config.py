"""Limits and thresholds that can be configured per deployment."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BlacklistRules:
    """Blacklist thresholds. A user or session is blacklisted when it strictly exceeds its limit."""

    max_clicks_per_session: float = 100
    max_blind_carts: int = 50


@dataclass(frozen=True)
class SegmentRules:
    """RFM thresholds for the VIP, Newbie, Churning and Regular segments."""

    recent_days: int = 30
    vip_min_orders: int = 3
    vip_spend_above: float = 50
    churn_after_days: int = 60


@dataclass(frozen=True)
class IngestLimits:
    """Size limits for micro-batches and inbox files."""

    export_events_per_batch: int = 100_000
    topic_records_per_batch: int = 250_000
    inbox_events_per_file: int = 1_000
    inbox_files_per_batch: int = 10_000


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for a scheduled stage that fails or times out. A timeout of 0 or None means no time limit."""

    retries: int = 2
    delay_seconds: float = 60
    timeout_seconds: float | None = 600
