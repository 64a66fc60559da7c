"""Streaming upserts of reviews and feeds.

Each micro-batch is deduplicated to one row per key, which is then ranked against the existing row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.jobs.facts import backfill_review_keys
from tillhouse.jobs.upsert import upsert
from tillhouse.plans import notes
from tillhouse.plans.dimensions import REVIEW_RANK, build_review_dimension
from tillhouse.plans.tables import DIM_NOTES, DIM_REVIEW
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.store import Transaction
from tillhouse.streaming.runner import StreamJob

REJECTED_FEED_ITEMS = "streamed_feed_rejects"


def _apply_reviews(
    change: Transaction, reviews: DataFrame, load_time: datetime
) -> None:
    """Upsert reviews and backfill their keys in the fact table.

    Every input row increments `review_count`, so only stream rows that no batch load has processed.
    """
    merge_exprs = {"review_count": "old.review_count + new.review_count"}
    upsert(
        change,
        DIM_REVIEW,
        build_review_dimension(reviews),
        load_time,
        rank=REVIEW_RANK,
        combine=merge_exprs,
    )
    backfill_review_keys(change, reviews, load_time)


def _apply_feeds(change: Transaction, feeds: DataFrame, load_time: datetime) -> None:
    """Upsert valid items, and append malformed feeds and invalid items to `streamed_feed_rejects`."""
    items_df = checkpoint(notes.validate_items(feeds))
    latest_notes_df = notes.get_latest_versions(notes.note_versions(items_df))
    merge_exprs = {
        "intelligence_date": "least(old.intelligence_date, new.intelligence_date)",
        "version_count": "coalesce(old.version_count, 0) + new.version_count",
    }
    run_concurrently(
        change.spark,
        lambda: upsert(
            change,
            DIM_NOTES,
            latest_notes_df,
            load_time,
            rank=notes.NOTE_RANK,
            combine=merge_exprs,
        ),
        lambda: change.append(REJECTED_FEED_ITEMS, notes.skipped_items(items_df)),
    )


REVIEWS_JOB = StreamJob("reviews", "raw_order_reviews", _apply_reviews)
NOTES_JOB = StreamJob("notes", "intelligence_feeds", _apply_feeds)
