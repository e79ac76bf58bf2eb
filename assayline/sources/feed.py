"""Paged feeds as Spark sources.

A feed transport answers a DataFrame of page requests with a DataFrame of
fetch results, so requests run in parallel on the executors, one wave at a
time. :class:`RecordedFeed` serves a feed whose answers are stored as
tables: the body of every page and the reply to every request attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.operators import retry

PAGE_KEY = ["feed_id", "page_no"]

EMPTY_PAGE = '{"activities": []}'

FETCH_COLUMNS = [
    "attempts",
    "outcome",
    "last_reply_kind",
    "http_status",
    "sleep_seconds",
    "wait_ms",
    "body",
]


class RecordedFeed:
    """A feed answered from recorded tables.

    ``pages`` holds (feed_id, page_no, body) - what an ``ok`` reply returns;
    ``replies`` holds one row per (feed_id, page_no, attempt_no) with
    reply_kind, http_status and latency_ms. The retry rule decides how many
    attempts a request makes and how long it waits.
    """

    def __init__(
        self,
        pages: DataFrame,
        replies: DataFrame,
        max_attempts: int = retry.MAX_ATTEMPTS,
        base_delay: int = retry.BASE_DELAY_SECONDS,
    ):
        self.pages = pages
        self.replies = replies
        self.max_attempts = max_attempts
        self.base_delay = base_delay

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Answer requests (feed_id, page_no, ...) with the fetch columns added.

        A page that ``pages`` doesn't list, past a feed's end or of an unknown
        feed, is answered at once with an empty page; a listed one without a
        recorded reply fails after zero attempts. Only the requested pages'
        replies and bodies are read.
        """
        wanted = requests.select(*PAGE_KEY).distinct()
        replies = self.replies.join(wanted, PAGE_KEY, "left_semi")
        result = retry.outcomes(replies, self.max_attempts, self.base_delay)
        bodies = self.pages.select(*PAGE_KEY, "body", F.lit(True).alias("_listed")).join(wanted, PAGE_KEY, "left_semi")
        answered = requests.join(result, PAGE_KEY, "left").join(bodies, PAGE_KEY, "left")
        empty = F.col("_listed").isNull() & F.col("attempts").isNull()
        return answered.withColumns(
            {
                "attempts": F.coalesce(F.col("attempts"), F.when(empty, 1).otherwise(0)),
                "outcome": F.coalesce(F.col("outcome"), F.when(empty, "ok").otherwise("failed")),
                "last_reply_kind": F.coalesce(F.col("last_reply_kind"), F.when(empty, "ok")),
                "http_status": F.coalesce(F.col("http_status"), F.when(empty, 200)),
                "sleep_seconds": F.coalesce(F.col("sleep_seconds"), F.lit(0)),
                "wait_ms": F.coalesce(F.col("wait_ms"), F.lit(0).cast("long")),
                "body": F.when(empty, EMPTY_PAGE).when(F.col("outcome") == F.lit("ok"), F.col("body")),
            }
        ).drop("_listed")
