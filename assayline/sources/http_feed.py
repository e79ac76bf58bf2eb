"""A feed transport that requests pages over HTTP from the executors.

Requests are a DataFrame of (feed_id, page_no, page_offset, page_limit, ...);
each Spark task takes a batch of them and fetches them one by one with the
same retry rule as :mod:`assayline.operators.retry`: up to three attempts,
connection errors, timeouts and status 500 or above retried with a doubling
sleep, anything else failing at once. How many requests run at the same time
is set by the number of partitions of the request frame.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from assayline.operators import retry

FETCH_SCHEMA = (
    "feed_id bigint, page_no bigint, attempts int, outcome string, last_reply_kind string, "
    "http_status int, sleep_seconds int, wait_ms bigint, body string"
)


class Reply:
    """What one attempt got back: a kind, a status (if any) and the body text."""

    def __init__(self, kind: str, status: int | None = None, body: str | None = None, latency_ms: int = 0):
        self.kind = kind
        self.status = status
        self.body = body
        self.latency_ms = latency_ms


def urllib_get(url: str, timeout: float) -> Reply:
    """One GET with the standard library; classifies the result as a reply kind."""
    start = time.monotonic()
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            data = response.read()
            status = response.status
    except urllib.error.HTTPError as err:
        return Reply("http_error", err.code, None, int(1000 * (time.monotonic() - start)))
    except TimeoutError:
        return Reply("timeout", None, None, int(1000 * timeout))
    except (http.client.HTTPException, urllib.error.URLError, OSError) as err:
        # A reply cut off in transfer is an http.client.IncompleteRead.
        kind = "timeout" if isinstance(getattr(err, "reason", None), TimeoutError) else "connection_error"
        return Reply(kind, None, None, int(1000 * (time.monotonic() - start)))
    latency = int(1000 * (time.monotonic() - start))
    try:
        body = data.decode("utf-8")
        json.loads(body)
    except ValueError:
        return Reply("invalid_json", status, None, latency)
    return Reply("ok", status, body, latency)


def fetch_with_retry(
    get: Callable[[], Reply],
    sleep: Callable[[float], None] = time.sleep,
    max_attempts: int = retry.MAX_ATTEMPTS,
    base_delay: int = retry.BASE_DELAY_SECONDS,
) -> dict:
    """Run ``get`` under the retry rule; returns the fetch columns of one request."""
    attempts = slept = waited = 0
    reply = None
    for n in range(1, max_attempts + 1):
        reply = get()
        attempts = n
        waited += reply.latency_ms
        retryable = reply.kind in retry.RETRYABLE_KINDS or (
            reply.kind == "http_error" and reply.status is not None and reply.status >= retry.FIRST_RETRYABLE_STATUS
        )
        if not retryable or n == max_attempts:
            break
        delay = base_delay * 2 ** (n - 1)
        sleep(delay)
        slept += delay
    return {
        "attempts": attempts,
        "outcome": "ok" if reply.kind == "ok" else "failed",
        "last_reply_kind": reply.kind,
        "http_status": reply.status,
        "sleep_seconds": slept,
        "wait_ms": waited + 1000 * slept,
        "body": reply.body if reply.kind == "ok" else None,
    }


class HttpFeed:
    """Pages of a REST resource addressed by ``limit`` and ``offset`` query parameters.

    ``get`` and ``sleep`` may be replaced (for instance in tests); they are
    shipped to the executors with the task, so they must be picklable. The
    requests of a wave are dealt over ``parallel_requests`` tasks, whichever
    feeds they belong to.
    """

    def __init__(
        self,
        url: str,
        timeout: float = 30.0,
        get: Callable[[str, float], Reply] = urllib_get,
        sleep: Callable[[float], None] = time.sleep,
        max_attempts: int = retry.MAX_ATTEMPTS,
        base_delay: int = retry.BASE_DELAY_SECONDS,
        parallel_requests: int = 32,
    ):
        self.url = url
        self.parallel_requests = parallel_requests
        self.timeout = timeout
        self.get = get
        self.sleep = sleep
        self.max_attempts = max_attempts
        self.base_delay = base_delay

    def page_url(self, limit: int, offset: int) -> str:
        sep = "&" if "?" in self.url else "?"
        return f"{self.url}{sep}{urllib.parse.urlencode({'limit': int(limit), 'offset': int(offset)})}"

    def _fetch_batches(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for feed_id, page_no, limit, offset in zip(batch["feed_id"], batch["page_no"], batch["page_limit"], batch["page_offset"]):
                url = self.page_url(limit, offset)
                result = fetch_with_retry(
                    lambda: self.get(url, self.timeout), self.sleep, self.max_attempts, self.base_delay
                )
                rows.append({"feed_id": int(feed_id), "page_no": int(page_no), **result})
            yield pd.DataFrame(
                rows,
                columns=["feed_id", "page_no", "attempts", "outcome", "last_reply_kind", "http_status", "sleep_seconds", "wait_ms", "body"],
            ).astype({"http_status": "Int64"})

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Answer requests (feed_id, page_no, page_offset, page_limit, ...) with fetch columns."""
        # With a stated number, adaptive execution does not merge the partitions.
        keys = requests.select("feed_id", "page_no", "page_limit", "page_offset").repartition(
            self.parallel_requests, "feed_id", "page_no"
        )
        fetched = keys.mapInPandas(self._fetch_batches, FETCH_SCHEMA)
        return requests.join(fetched, ["feed_id", "page_no"], "left")
