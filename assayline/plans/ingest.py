"""Walking paged feeds in waves, landing pages, resuming after a stop.

A feed's end is only known from its first short page, so pages are
requested in waves: every open feed asks for its next pages at once, the
wave's results are written to the run folder (each request is made exactly
once, and the written table cuts the lineage), and feeds that reached a
short or failed page close. A feed's next wave covers the pages its
``page_meta.total_count`` announces, and at least double the last wave, so
most feeds need two waves and none more than about log2(pages). Pages
requested past a feed's end are never reported or landed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.pages import with_page_parse
from assayline.operators.pages import page_validity
from assayline.schemas import LANDED_SCHEMA
from assayline.sources.steps import Steps
from assayline.sources.tables import read_parquet_if_present

PAGE_KEY = ["feed_id", "page_no"]

WALK_COLUMNS = [
    "feed_id",
    "page_no",
    "page_offset",
    "page_limit",
    "source",
    "outcome",
    "attempts",
    "sleep_seconds",
    "wait_ms",
    "last_reply_kind",
    "http_status",
    "record_count",
    "body",
    "landed_at",
    "stops",
]


# Page numbers made from one row at a time, so that no array grows with a feed.
_PAGE_BLOCK = 4096


def _resolve_wave(open_feeds: DataFrame, transport, known: DataFrame | None) -> DataFrame:
    end = F.col("cursor") + F.col("size") - 1
    blocks = open_feeds.select(
        "*", F.explode(F.sequence(F.col("cursor"), end, F.lit(_PAGE_BLOCK).cast("long"))).alias("_from")
    )
    pages = blocks.select(
        "feed_id",
        "page_limit",
        F.explode(F.sequence(F.col("_from"), F.least(end, F.col("_from") + _PAGE_BLOCK - 1))).alias("page_no"),
    ).withColumn("page_offset", (F.col("page_no") - 1) * F.col("page_limit"))
    if known is not None:
        pages = pages.join(known.select(*PAGE_KEY, F.col("record_count").alias("_known")), PAGE_KEY, "left")
    else:
        pages = pages.withColumn("_known", F.lit(None).cast("int"))
    reused = pages.where(F.col("_known").isNotNull()).select(
        *PAGE_KEY,
        "page_offset",
        "page_limit",
        F.lit("reused").alias("source"),
        F.lit("ok").alias("outcome"),
        F.lit(None).cast("int").alias("attempts"),
        F.lit(None).cast("int").alias("sleep_seconds"),
        F.lit(None).cast("long").alias("wait_ms"),
        F.lit(None).cast("string").alias("last_reply_kind"),
        F.lit(None).cast("int").alias("http_status"),
        F.col("_known").cast("int").alias("record_count"),
        F.lit(None).cast("string").alias("body"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        F.lit(None).cast("long").alias("total_count"),
    )
    requests = pages.where(F.col("_known").isNull()).select(*PAGE_KEY, "page_offset", "page_limit")
    fetched = with_page_parse(transport.fetch(requests), records=False)
    # An ok reply whose body is unusable counts as a failed request.
    ok = (F.col("outcome") == F.lit("ok")) & F.col("valid")
    requested = fetched.select(
        *PAGE_KEY,
        "page_offset",
        "page_limit",
        F.lit("requested").alias("source"),
        F.when(ok, F.lit("landed")).otherwise(F.lit("failed")).alias("outcome"),
        F.col("attempts").cast("int"),
        F.col("sleep_seconds").cast("int"),
        F.col("wait_ms").cast("long"),
        "last_reply_kind",
        F.col("http_status").cast("int"),
        F.when(ok, F.col("record_count")).cast("int").alias("record_count"),
        F.when(ok, F.col("body")).alias("body"),
        F.when(ok, F.localtimestamp()).alias("landed_at"),
        F.when(ok, F.col("_env.page_meta.total_count")).alias("total_count"),
    )
    resolved = reused.unionByName(requested)
    stops = (F.col("outcome") == F.lit("failed")) | (F.col("record_count") < F.col("page_limit"))
    return resolved.withColumn("stops", stops)


def _up_to_stop(pages: DataFrame, stop: DataFrame) -> DataFrame:
    """Pages that don't lie past their feed's first stop."""
    return pages.join(stop, "feed_id", "left").where(F.col("_stop").isNull() | (F.col("page_no") <= F.col("_stop"))).drop("_stop")


def newly_landed(walked: DataFrame) -> DataFrame:
    """The usable pages a walk fetched, as rows of the landed table."""
    fetched = (F.col("source") == "requested") & (F.col("outcome") == "landed")
    return walked.where(fetched).select(*LANDED_SCHEMA.fieldNames())


def _append_landed(pages: DataFrame, sink: str, again: bool) -> None:
    """Append pages to the landed table's folder; ``again`` leaves out those that an interrupted run appended."""
    there = read_parquet_if_present(pages.sparkSession, sink) if again else None
    if there is not None:
        pages = pages.join(there.select(*PAGE_KEY, "landed_at"), [*PAGE_KEY, "landed_at"], "left_anti")
    pages.write.mode("append").parquet(sink)


def walk(
    feeds: DataFrame,
    transport,
    steps: Steps,
    known: DataFrame | None = None,
    first_wave: int = 8,
    landed_sink: str | None = None,
) -> DataFrame:
    """Walk feeds (feed_id, page_limit[, cursor]) from ``cursor`` (default 1) to their first stop.

    ``known`` (feed_id, page_no, record_count) lists pages with a usable
    landed copy; they are reused without a request. With ``landed_sink``,
    each wave appends its usable fetched pages up to the stop to the Parquet
    table in that folder. Waves are stored as ``steps``: with restartable
    ones, a walk that was cut off goes on after its last stored wave, and each
    page is landed once. Returns one row per page up to and including each
    feed's stop.
    """
    cursor = F.col("cursor") if "cursor" in feeds.columns else F.lit(1)
    following = feeds.select(
        "feed_id", "page_limit", cursor.cast("long").alias("cursor"), F.lit(first_wave).cast("long").alias("size")
    )
    waves: list[DataFrame] = []
    while True:
        number = len(waves)
        # The open feeds are written for every wave, so a wave's plan is as
        # short as the first one's.
        open_feeds = steps.table(f"open{number}", lambda: following)
        finished = open_feeds.isEmpty()
        if finished and waves:
            break
        stored = steps.table(f"wave{number}", lambda: _resolve_wave(open_feeds, transport, known))
        waves.append(stored)
        if finished:
            break
        stop = stored.where("stops").groupBy("feed_id").agg(F.min("page_no").alias("_stop"))
        if landed_sink is not None:
            _append_landed(newly_landed(_up_to_stop(stored, stop)), landed_sink, again=f"wave{number}" in steps.earlier)
        announced = stored.groupBy("feed_id").agg(F.max("total_count").alias("_total"))
        next_cursor = F.col("cursor") + F.col("size")
        # The short page that ends a feed of T records is page floor(T / limit) + 1.
        last_page = F.floor(F.col("_total") / F.col("page_limit")) + 1
        next_size = F.greatest(F.col("size") * 2, F.coalesce(last_page - next_cursor + 1, F.lit(0)))
        following = (
            open_feeds.join(stop, "feed_id", "left_anti")
            .join(announced, "feed_id", "left")
            .select("feed_id", "page_limit", next_cursor.alias("cursor"), next_size.cast("long").alias("size"))
        )
    resolved = reduce(DataFrame.unionByName, waves)
    stop = resolved.where("stops").groupBy("feed_id").agg(F.min("page_no").alias("_stop"))
    return _up_to_stop(resolved, stop).select(*WALK_COLUMNS)


def usable_landed(landed: DataFrame) -> DataFrame:
    """(feed_id, page_no, record_count) of pages with a usable landed copy."""
    return page_validity(landed).where(F.col("any_valid")).select(*PAGE_KEY, "record_count")


def feed_status(walked: DataFrame) -> DataFrame:
    """Per feed: the stop page and whether the feed is complete (short page)."""
    stops = walked.where("stops")
    return stops.groupBy("feed_id").agg(
        F.min("page_no").alias("stop_page"),
        F.min_by(F.col("outcome") != F.lit("failed"), F.col("page_no")).alias("completed"),
    )
