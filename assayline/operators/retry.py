"""The retry and backoff rule for page requests, as Spark expressions.

A request is tried up to ``max_attempts`` times. Connection errors,
timeouts and HTTP errors with status 500 or above are retried; any other
HTTP error and a reply that is not JSON fail at once; ``ok`` succeeds. After
failed attempt n, when another follows, the client sleeps
``base_delay * 2**(n-1)`` seconds.

Replies come as rows (feed_id, page_no, attempt_no, reply_kind, http_status,
latency_ms); attempt n gets the reply listed for n, or the last listed one
when n is past the list. Only the first ``max_attempts`` listed replies of a
page can matter, so each page's list is bounded before it is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ATTEMPTS = 3
BASE_DELAY_SECONDS = 2
RETRYABLE_KINDS = ("connection_error", "timeout")
FIRST_RETRYABLE_STATUS = 500

PAGE_KEY = ["feed_id", "page_no"]


def is_retryable(reply: Column) -> Column:
    """Connection errors, timeouts and server errors (status 500 and above) are retried."""
    kind = reply["reply_kind"]
    server_error = (kind == F.lit("http_error")) & (reply["http_status"] >= F.lit(FIRST_RETRYABLE_STATUS))
    return F.coalesce(kind.isin(*RETRYABLE_KINDS) | server_error, F.lit(False))


def sleep_before(attempts: Column, base_delay: int = BASE_DELAY_SECONDS) -> Column:
    """Total sleep of a request that made ``attempts`` attempts (none after the last)."""
    return (F.lit(base_delay) * (F.pow(F.lit(2), attempts - 1) - 1)).cast("int")


def listed_replies(replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per (feed_id, page_no): the first ``max_attempts`` listed replies, sorted.

    At most ``max_attempts`` rows per page are gathered, however long the
    recorded list is.
    """
    return (
        replies.where(F.col("attempt_no") <= max_attempts)
        .dropDuplicates([*PAGE_KEY, "attempt_no"])
        .groupBy(*PAGE_KEY)
        .agg(F.sort_array(F.collect_list(reply_struct())).alias("_listed"))
    )


def reply_struct() -> Column:
    """The fields of one attempt's reply, ordered by attempt number."""
    return F.struct("attempt_no", "reply_kind", "http_status", "latency_ms")


def outcomes(replies: DataFrame, max_attempts: int = MAX_ATTEMPTS, base_delay: int = BASE_DELAY_SECONDS) -> DataFrame:
    """Per (feed_id, page_no): attempts, outcome, last reply, sleep and wait time."""
    return outcomes_from_listed(listed_replies(replies, max_attempts), max_attempts, base_delay)


def outcomes_from_listed(listed: DataFrame, max_attempts: int = MAX_ATTEMPTS, base_delay: int = BASE_DELAY_SECONDS) -> DataFrame:
    """Apply the rule to gathered replies (feed_id, page_no, _listed sorted by attempt)."""
    n_listed = F.size("_listed")
    replies_by_attempt = [F.element_at("_listed", F.least(F.lit(n), n_listed)) for n in range(1, max_attempts + 1)]
    attempts = F.lit(max_attempts)
    for n in range(max_attempts - 1, 0, -1):
        attempts = F.when(~is_retryable(replies_by_attempt[n - 1]), F.lit(n)).otherwise(attempts)
    with_attempts = listed.withColumns(
        {"_by_attempt": F.array(*replies_by_attempt), "attempts": attempts.cast("int")}
    )
    made = F.slice("_by_attempt", 1, F.col("attempts"))
    last = F.element_at("_by_attempt", F.col("attempts"))
    sleep = sleep_before(F.col("attempts"), base_delay)
    latency = F.aggregate(made, F.lit(0).cast("long"), lambda acc, r: acc + F.coalesce(r["latency_ms"], F.lit(0)).cast("long"))
    return with_attempts.select(
        *PAGE_KEY,
        "attempts",
        F.when(last["reply_kind"] == F.lit("ok"), F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        last["reply_kind"].alias("last_reply_kind"),
        last["http_status"].cast("int").alias("http_status"),
        sleep.alias("sleep_seconds"),
        (latency + F.lit(1000) * sleep.cast("long")).alias("wait_ms"),
    )
