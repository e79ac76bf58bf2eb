"""Interrupted runs resume without losing or repeating work."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.functions.measures import parse_number
from assayline.operators.snapshots import SnapshotTable
from assayline.plans import feeds
from assayline.schemas import LANDED_SCHEMA
from assayline.sources.http_feed import HttpFeed, Reply
from assayline.sources.workspace import run_dir
from tests.compare import same_rows


def _serve(total, broken_page=None):
    # A made-up feed of `total` records; `broken_page` always answers 503.
    def get(url, timeout):
        from urllib.parse import parse_qs, urlparse

        q = parse_qs(urlparse(url).query)
        offset, limit = int(q["offset"][0]), int(q["limit"][0])
        if broken_page is not None and offset // limit + 1 == broken_page:
            return Reply("http_error", 503)
        recs = [{"activity_id": i} for i in range(offset, min(offset + limit, total))]
        return Reply("ok", 200, json.dumps({"page_meta": {"limit": limit, "offset": offset}, "activities": recs}))

    return get


NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)


def _expected(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if NUMBER.fullmatch(t):
        return float(t)
    if SPECIAL.fullmatch(t):
        low = t.lower()
        return float("nan") if low.endswith("nan") else (float("-inf") if t.startswith("-") else float("inf"))
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t+-.0123456789eEnaNIfiytd,_x/", max_size=8)), min_size=50, max_size=200))
def test_number_rule_matches_python(spark, texts):
    got = [r["v"] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t").alias("v")).collect()]
    for text, value in zip(texts, got):
        want = _expected(text)
        if want is None or value is None:
            assert want is None and value is None, text
        elif want != want:
            assert value != value, text
        else:
            assert value == want, text


def test_resume_with_another_page_size_is_refused(spark):
    out = run_dir(spark, "page_size_test")
    nothing = spark.createDataFrame([], LANDED_SCHEMA)
    first = feeds.ingest_run(spark, spark.createDataFrame([(1, 4)], "feed_id bigint, page_limit int"), nothing, HttpFeed("http://feed.invalid/a", get=_serve(10), sleep=lambda s: None), f"{out}/run1")
    with pytest.raises(feeds.PageSizeChanged):
        feeds.ingest_run(spark, spark.createDataFrame([(1, 5)], "feed_id bigint, page_limit int"), first["landed"], HttpFeed("http://feed.invalid/a", get=_serve(10), sleep=lambda s: None), f"{out}/run2")


def test_snapshot_times_rise_whatever_the_time_zones(spark):
    # The session lies hours behind UTC, where the first version was written.
    zone = spark.conf.get("spark.sql.session.timeZone")
    row = "SELECT 0L AS snapshot_version, timestamp_ntz'{}' AS written_at, 1L AS activity_id"
    base = spark.sql(row.format("2090-01-01 12:00:00"))
    table = SnapshotTable(spark, f"{run_dir(spark, 'zones')}/table", base, ["activity_id"])
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for _ in range(2):
            table.append(base)
        rows = table.read().selectExpr("snapshot_version", "string(written_at)").orderBy("snapshot_version").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    times = [r[1] for r in rows]
    assert times == ["2090-01-01 12:00:00", "2090-01-01 12:00:00.000001", "2090-01-01 12:00:00.000002"]
