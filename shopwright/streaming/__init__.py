"""Streaming jobs that incrementally update tables as files arrive.

Rows can arrive arbitrarily late, so no watermark could safely evict per-row state. That state is
kept in Parquet tables instead of the state store, and each micro-batch is pre-aggregated before it
is merged into them. Every job resumes from its target on restart, without data loss or duplicates.

By default a job processes the available files and returns its result. With a trigger interval in
``every``, such as ``"1 minute"``, it keeps running. ``files_per_trigger`` limits micro-batch size.
"""

from shopwright.streaming.ingest import stream_ingest_feed
from shopwright.streaming.orders import (
    stream_cancellation_windows,
    stream_monthly_revenue,
)
from shopwright.streaming.payments import stream_payment_matching
from shopwright.streaming.ratings import stream_product_ratings

__all__ = [
    "stream_ingest_feed",
    "stream_monthly_revenue",
    "stream_cancellation_windows",
    "stream_payment_matching",
    "stream_product_ratings",
]
