"""Jobs over the paged feed: fetching, landing, resuming, validating, normalising."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import is_measurement, parse_number, upper_type
from assayline.functions.pages import with_page_parse
from assayline.operators import pages as page_ops
from assayline.operators import quality, retry, sinks
from assayline.plans import ingest
from assayline.plans.gold import gold_pipeline
from assayline.plans.silver_build import silver_pipeline
from assayline.schemas import LANDED_SCHEMA, RECORD_FIELDS
from assayline.sources.feed import RecordedFeed
from assayline.sources.steps import Steps
from assayline.sources.tables import read_table
from assayline.sources.workspace import run_dir

PAGE_KEY = ["feed_id", "page_no"]

log = logging.getLogger(__name__)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_pages")


def _feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_replies")


def _feeds(feed_pages: DataFrame) -> DataFrame:
    return feed_pages.groupBy("feed_id").agg(F.max("page_limit").alias("page_limit"))


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested page: attempts made, outcome, last reply and time spent waiting."""
    return retry.outcomes(_replies(spark, data_dir))


def dedupe_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed row per page: the latest landing, ties to the greatest body."""
    return page_ops.latest_copy(_landed(spark, data_dir))


def raw_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct landed row: page metadata, record count and any problem with the body."""
    return page_ops.scan_pages(_landed(spark, data_dir))


def validate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable pages and gaps; every copy of an unusable page goes to quarantine."""
    landed = _landed(spark, data_dir)
    out = run_dir(spark, "validate_pages")
    sinks.write_parquet(page_ops.bad_and_missing(landed), f"{out}/problems", replace=True)
    problems = spark.read.parquet(f"{out}/problems")
    bad = problems.where(F.col("problem") == "bad_body").select(*PAGE_KEY)
    sinks.write_parquet(landed.join(bad, PAGE_KEY, "left_semi"), f"{out}/quarantine", replace=True)
    return problems


def page_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages, usable pages, records and short pages per feed, plus a total row."""
    return page_ops.record_counts(_landed(spark, data_dir))


def pending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages each feed serves that have no usable landed copy, and why."""
    return page_ops.pending(_feed_pages(spark, data_dir), _landed(spark, data_dir))


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: where a resumed ingest starts, or the last page of a completed feed."""
    return page_ops.resume_points(_feeds(_feed_pages(spark, data_dir)), _landed(spark, data_dir))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose landed and served bodies hold different activity id sets, with the differences counted."""
    return page_ops.drift(_landed(spark, data_dir), _feed_pages(spark, data_dir))


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status row per feed from what it serves, what landed and how fetches go."""
    served = _feed_pages(spark, data_dir)
    landed = _landed(spark, data_dir)
    sizes = with_page_parse(served, records=False).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("total_pages"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("record_count"))), F.lit(0)).cast("long").alias("records_served"),
    )
    usable = page_ops.page_validity(landed).where(F.col("any_valid")).select(*PAGE_KEY, "record_count")
    landed_valid = (
        usable.join(served.select(*PAGE_KEY), PAGE_KEY, "left_semi")
        .groupBy("feed_id")
        .agg(F.count(F.lit(1)).alias("landed_valid"))
    )
    fetches = retry.outcomes(_replies(spark, data_dir)).groupBy("feed_id").agg(
        F.count_if(F.col("outcome") == "failed").alias("failing_pages"),
        F.count_if(F.col("attempts") > 1).alias("retried_pages"),
        F.sum("sleep_seconds").cast("long").alias("sleep_seconds"),
    )
    completed = page_ops.resume_from_usable(_feeds(served), usable).select("feed_id", "completed")
    joined = sizes.join(landed_valid, "feed_id", "left").join(fetches, "feed_id", "left").join(completed, "feed_id", "left")
    landed_n = F.coalesce(F.col("landed_valid"), F.lit(0)).cast("long")
    return joined.select(
        "feed_id",
        "total_pages",
        landed_n.alias("landed_valid"),
        (F.col("total_pages") - landed_n).alias("pending"),
        F.coalesce(F.col("completed"), F.lit(False)).alias("completed"),
        F.coalesce(F.col("failing_pages"), F.lit(0)).cast("long").alias("failing_pages"),
        F.coalesce(F.col("retried_pages"), F.lit(0)).cast("long").alias("retried_pages"),
        F.coalesce(F.col("sleep_seconds"), F.lit(0)).cast("long").alias("sleep_seconds"),
        "records_served",
    )


def normalize_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the chosen copy of every landed page, written per page and combined."""
    out = run_dir(spark, "normalize_pages")
    return normalize_landed(spark, _landed(spark, data_dir), out, replace=True)


def normalize_landed(
    spark: SparkSession, landed: DataFrame, out: str, replace: bool = False, per_page_json: bool = True
) -> DataFrame:
    """Choose one copy per page, quarantine unusable pages, explode records.

    Writes records as JSON per page (a ``feed_id=/page_no=`` folder each,
    numeric page order), all records as one JSON dataset, and the unusable
    pages to a quarantine table; returns the combined records. With
    ``replace`` the outputs replace earlier ones under ``out``. The per-page
    output makes one small file per page; ``per_page_json=False`` skips it
    for feeds with very many pages.
    """
    chosen = with_page_parse(page_ops.latest_copy(landed))
    # One parse serves both outputs: records of usable pages, plus one row
    # per unusable page that keeps its body for the quarantine.
    rows = chosen.select(
        *LANDED_SCHEMA.fieldNames()[:-1],
        "problem",
        F.when(~F.col("valid"), F.col("body")).alias("bad_body"),
        F.posexplode_outer(F.when(F.col("valid"), F.col("_env.activities"))).alias("_pos", "_r"),
    )
    sinks.write_parquet(rows, f"{out}/parsed", replace=replace)
    parsed = spark.read.parquet(f"{out}/parsed")
    quarantine = parsed.where(F.col("problem").isNotNull()).select(
        *LANDED_SCHEMA.fieldNames()[:-1], F.col("bad_body").alias("body"), "problem"
    )
    sinks.write_parquet(quarantine, f"{out}/quarantine", replace=replace)
    recs = parsed.where(F.col("problem").isNull() & F.col("_pos").isNotNull()).select(
        *PAGE_KEY,
        (F.col("_pos") + 1).cast("int").alias("record_pos"),
        *[(F.upper(F.col(f"_r.{c}")) if c == "standard_type" else F.col(f"_r.{c}")).alias(c) for c in RECORD_FIELDS],
    )
    sinks.write_parquet(recs, f"{out}/records", replace=replace)
    stored = spark.read.parquet(f"{out}/records")
    if per_page_json:
        sinks.write_json_lines(stored, f"{out}/records_by_page", partition_by=PAGE_KEY, replace=replace)
    sinks.write_json_lines(stored, f"{out}/records_combined", replace=replace)
    return stored


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed read afresh from page 1 to its first short page, in waves."""
    served = _feed_pages(spark, data_dir)
    transport = RecordedFeed(served, _replies(spark, data_dir))
    walked = ingest.walk(_feeds(served), transport, Steps(spark, run_dir(spark, "paged_scan")))
    ok = walked.where(F.col("outcome") == "landed")
    return ok.select(
        *PAGE_KEY,
        "page_offset",
        "record_count",
        (F.col("record_count") < F.col("page_limit")).alias("is_last"),
        "body",
    )


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume every feed from what has landed; fetch, validate and land the rest."""
    served = _feed_pages(spark, data_dir)
    transport = RecordedFeed(served, _replies(spark, data_dir))
    return ingest_run(spark, served.select("feed_id", "page_limit"), _landed(spark, data_dir), transport, run_dir(spark, "ingest"))["requests"]


def landing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest run and wave: pages requested, landed, failed and unanswered, and the records landed."""
    # One row per page first, so requests that were logged twice count once.
    pages = read_table(spark, data_dir, "ingest_requests").groupBy("run_id", "wave_no", *PAGE_KEY).agg(
        F.min("requested_at").alias("requested_at"),
        F.coalesce(F.bool_or(F.col("outcome") == "landed"), F.lit(False)).alias("landed"),
        F.coalesce(F.bool_or(F.col("outcome") == "failed"), F.lit(False)).alias("failed"),
        F.max(F.when(F.col("outcome") == "landed", F.col("record_count"))).alias("records"),
    )
    landed, failed = F.col("landed"), F.col("failed")
    return pages.groupBy("run_id", "wave_no").agg(
        F.min("requested_at").alias("started_at"),
        F.count(F.lit(1)).alias("pages_requested"),
        F.count_if(landed).alias("pages_landed"),
        F.count_if(~landed & failed).alias("pages_failed"),
        F.count_if(~landed & ~failed).alias("pages_unanswered"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records_landed"),
    )


class PageSizeChanged(ValueError):
    """A feed's landed pages were requested with another page size."""


def check_page_sizes(feeds: DataFrame, landed: DataFrame) -> None:
    """Refuse to resume a feed whose landed pages were requested with another page size.

    Offsets of a resumed walk are computed from the page size, so mixing
    sizes would skip or repeat records.
    """
    limits = feeds.select("feed_id", F.col("page_limit").alias("_limit")).distinct()
    changed = landed.select("feed_id", "page_limit").distinct().join(limits, "feed_id").where(
        F.col("page_limit") != F.col("_limit")
    )
    first = changed.select("feed_id").limit(1).collect()
    if first:
        raise PageSizeChanged(f"feed {first[0]['feed_id']} landed pages with another page size")


REQUEST_COLUMNS = [
    *PAGE_KEY,
    "page_offset",
    "outcome",
    "attempts",
    "sleep_seconds",
    "last_reply_kind",
    "http_status",
    "record_count",
]


def ingest_run(
    spark: SparkSession, feeds: DataFrame, landed: DataFrame, transport, out: str, landed_sink: str | None = None, restartable: bool = False
) -> dict:
    """One ingest run; returns the request report, feed status and landed table.

    New pages are appended to the Parquet table in the folder ``landed_sink``
    (default: one in the run folder ``out``), which may be the one ``landed``
    was read from. The returned landed table is ``landed`` plus this run's
    pages. The pages already usable are computed once and stored before the
    walk. With ``restartable``, a run that was cut off continues when it is
    started again with the same folder: it requests no page again that it
    stored, and still reports it.
    """
    steps = Steps(spark, f"{out}/steps", restartable)
    check_page_sizes(feeds, landed)
    known = steps.table("usable", lambda: ingest.usable_landed(landed))
    feed_limits = feeds.groupBy("feed_id").agg(F.max("page_limit").alias("page_limit"))
    resume = steps.table("resume", lambda: page_ops.resume_from_usable(feed_limits, known))
    start = feed_limits.join(resume.where(~F.col("completed")).select("feed_id", F.col("page").alias("cursor")), "feed_id")
    walked = ingest.walk(start, transport, steps, known, landed_sink=landed_sink or f"{out}/landed")
    done_before = resume.where(F.col("completed")).select("feed_id", F.col("page").alias("stop_page"), "completed")
    status = steps.table("feed_status", lambda: ingest.feed_status(walked.drop("body")).unionByName(done_before))
    return {
        "requests": walked.where(F.col("source") == "requested").select(*REQUEST_COLUMNS),
        "status": status,
        "landed": landed.select(*LANDED_SCHEMA.fieldNames()).unionByName(ingest.newly_landed(walked)),
    }


def flag_records(received: DataFrame, out: str) -> DataFrame:
    """Records equal in all fields once, each with the first rule it breaks or a null reason; written under ``out``."""
    spark = received.sparkSession
    sinks.write_parquet(received.distinct(), f"{out}/distinct")
    sinks.write_parquet(quality.quarantine_reasons(spark.read.parquet(f"{out}/distinct")), f"{out}/flagged")
    return spark.read.parquet(f"{out}/flagged")


# What can become of a record, in the order in which one of several copies decides.
FATES = ["bad_value", "bad_log_potency", "missing_id", "duplicate_id", "in_gold", "silver_only", "not_landed"]


def record_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every record that the feeds serve ended: not landed, set aside with a reason, in Silver only, or in Gold."""
    return trace_records(_feed_pages(spark, data_dir), _landed(spark, data_dir), run_dir(spark, "record_fates"))


def trace_records(served: DataFrame, landed: DataFrame, out: str) -> DataFrame:
    """(feed_id, activity_id, fate) for each id in the usable bodies of ``served``.

    The landed records of an id decide, whichever feed brought them. Of the
    reasons of several records of one id, the first in ``FATES`` counts.
    """
    usable = with_page_parse(served, records=False).where("valid")
    ids = usable.select("feed_id", F.explode("_env.activities.activity_id").alias("activity_id"))
    ids = ids.where(F.col("activity_id").isNotNull()).distinct()

    flagged = flag_records(page_ops.normalize(page_ops.latest_copy(landed)).select(*RECORD_FIELDS), out)
    measured = is_measurement(upper_type(), parse_number("standard_value"), F.col("standard_units"), "IC50", "nM")
    fate = F.coalesce("reason", F.when(measured, "in_gold").otherwise("silver_only"))
    first = F.min(F.array_position(F.array(*map(F.lit, FATES)), fate)).cast("int").alias("place")
    fates = flagged.groupBy("activity_id").agg(first)
    named = F.coalesce(F.element_at(F.array(*map(F.lit, FATES)), F.col("place")), F.lit("not_landed"))
    return ids.join(fates, "activity_id", "left").select("feed_id", "activity_id", named.alias("fate"))


def feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, normalise, clean, gate and type Silver, then write Gold, as one refresh; returns Gold.

    Records equal in all fields count once. Records that break a rule are
    written to the run's ``quarantine`` folder with their first reason, and
    the rest passes the gate. How many were dropped and set aside is logged
    and kept in the run's ``report``.
    """
    out = run_dir(spark, "feed_to_gold")
    served = _feed_pages(spark, data_dir)
    transport = RecordedFeed(served, _replies(spark, data_dir))
    run = ingest_run(spark, served.select("feed_id", "page_limit"), _landed(spark, data_dir), transport, f"{out}/ingest")
    received = normalize_landed(spark, run["landed"], f"{out}/normalize", replace=True).select(*RECORD_FIELDS)
    flagged = flag_records(received, out)
    quarantined = flagged.where(F.col("reason").isNotNull())
    sinks.write_parquet(quarantined, f"{out}/quarantine")

    counts = [("repeats_dropped", received.count() - flagged.count()), ("quarantined", quarantined.count())]
    sinks.write_parquet(spark.createDataFrame(counts, "step string, records bigint"), f"{out}/report")
    log.info("Refresh: %d repeated records dropped, %d quarantined", counts[0][1], counts[1][1])

    clean = flagged.where(F.col("reason").isNull()).select(*RECORD_FIELDS)
    silver = silver_pipeline(spark, clean, f"{out}/silver")
    return spark.table(gold_pipeline(spark, silver, f"{out}/gold")["gold"])


# Reference SQL (DuckDB dialect, input tables registered as views by name) --------

_RETRYABLE_SQL = "coalesce(({e}).kind IN ('connection_error', 'timeout') OR (({e}).kind = 'http_error' AND ({e}).status >= 500), false)"

FETCH_WITH_RETRY_SQL = f"""
WITH listed AS (
  SELECT feed_id, page_no,
         list(struct_pack(kind := reply_kind, status := http_status, ms := latency_ms) ORDER BY attempt_no) AS r
  FROM (SELECT DISTINCT feed_id, page_no, attempt_no, reply_kind, http_status, latency_ms
        FROM feed_replies WHERE attempt_no <= 3)
  GROUP BY 1, 2),
by_attempt AS (
  SELECT feed_id, page_no, [r[least(1, len(r))], r[least(2, len(r))], r[least(3, len(r))]] AS x FROM listed),
counted AS (
  SELECT *, CASE WHEN NOT {_RETRYABLE_SQL.format(e="x[1]")} THEN 1
                 WHEN NOT {_RETRYABLE_SQL.format(e="x[2]")} THEN 2 ELSE 3 END AS attempts
  FROM by_attempt)
SELECT feed_id, page_no, attempts::INT AS attempts,
       CASE WHEN x[attempts].kind = 'ok' THEN 'ok' ELSE 'failed' END AS outcome,
       x[attempts].kind AS last_reply_kind, x[attempts].status::INT AS http_status,
       (2 * (pow(2, attempts - 1) - 1))::INT AS sleep_seconds,
       (list_sum([coalesce(e.ms, 0) for e in x[1:attempts]]) + 1000 * (2 * (pow(2, attempts - 1) - 1)))::BIGINT AS wait_ms
FROM counted
"""

DEDUPE_LANDED_PAGES_SQL = """
SELECT feed_id, page_no, page_offset, page_limit, landed_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id, page_no ORDER BY landed_at DESC, body DESC) AS rn
  FROM landed_pages)
WHERE rn = 1
"""

LANDING_BATCHES_SQL = """
SELECT run_id, wave_no, min(requested_at) AS started_at, count(*)::BIGINT AS pages_requested,
       count_if(outcome = 'landed')::BIGINT AS pages_landed, count_if(outcome = 'failed')::BIGINT AS pages_failed,
       count_if(outcome IS NULL)::BIGINT AS pages_unanswered,
       coalesce(sum(record_count) FILTER (WHERE outcome = 'landed'), 0)::BIGINT AS records_landed
FROM (SELECT DISTINCT * FROM ingest_requests) GROUP BY 1, 2
"""
