"""Structured Streaming versions of the landing jobs.

Each job reuses the batch transformation unchanged on a file stream of
landing drops, and keeps its progress in a checkpoint folder so a restart
neither skips nor repeats a file. Sinks are either Spark's file sink
(exactly-once through its metadata log) or ``foreachBatch`` writes that
are idempotent per batch id.
"""

from stargaze.streaming.jobs import (
    changed_reviews_stream,
    daily_landings_snapshot,
    daily_landings_stream,
    start_daily_landings_stream,
    ingest_report_snapshot,
    landing_stream,
    late_reviews_snapshot,
    start_late_reviews_stream,
    start_ingest_report_stream,
    start_changed_reviews_stream,
    start_clean_stream,
    start_quarantine_stream,
    start_score_stream,
    start_yearly_counts_stream,
    yearly_counts_snapshot,
)

__all__ = [
    "changed_reviews_stream",
    "daily_landings_snapshot",
    "daily_landings_stream",
    "start_daily_landings_stream",
    "ingest_report_snapshot",
    "landing_stream",
    "late_reviews_snapshot",
    "start_late_reviews_stream",
    "start_ingest_report_stream",
    "start_changed_reviews_stream",
    "start_clean_stream",
    "start_quarantine_stream",
    "start_score_stream",
    "start_yearly_counts_stream",
    "yearly_counts_snapshot",
]
