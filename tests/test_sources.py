"""The HTTP transport with a scripted server, and the JSON file readers."""

from __future__ import annotations

import datetime as dt
import http.client
import json
import os
import tempfile
import urllib.request

import pytest
from pyspark.sql import functions as F
from assayline.operators import analytics
from assayline.sources.http_feed import Reply, fetch_with_retry, urllib_get
from assayline.sources.workspace import run_dir


def _page(records, limit, offset):
    # Made-up page bodies in the feed's envelope shape.
    return json.dumps({"page_meta": {"limit": limit, "offset": offset, "next": None}, "activities": records})


@pytest.mark.parametrize(
    "script, calls, sleeps, outcome",
    [
        (["ok"], 1, [], "ok"),
        (["connection_error", "connection_error", "ok"], 3, [2, 4], "ok"),
        (["timeout", "timeout", "ok"], 3, [2, 4], "ok"),
        ([500, "ok"], 2, [2], "ok"),
        ([400], 1, [], "failed"),
        (["timeout", "timeout", "timeout"], 3, [2, 4], "failed"),
        (["invalid_json"], 1, [], "failed"),
    ],
)
def test_fetch_with_retry_calls_and_sleeps(script, calls, sleeps, outcome):
    made, slept = [], []

    def get():
        step = script[min(len(made), len(script) - 1)]
        made.append(step)
        if step == "ok":
            return Reply("ok", 200, _page([{"activity_id": 9001, "standard_units": "ug/mL"}] * 3, 40, 120))
        if isinstance(step, int):
            return Reply("http_error", step)
        return Reply(step, 200 if step == "invalid_json" else None)

    result = fetch_with_retry(get, slept.append)
    assert (len(made), slept, result["outcome"]) == (calls, sleeps, outcome)
    assert result["sleep_seconds"] == sum(sleeps)


def test_partition_profile_sums_to_row_count(spark):
    df = spark.range(1000).repartition(7)
    prof = analytics.partition_profile(df)
    assert prof.agg(F.sum("rows")).first()[0] == 1000
    assert prof.count() == 7


def test_sinks_replace_only_when_asked(spark):
    from assayline.operators import sinks

    path = f"{run_dir(spark, 'sink_test')}/table"
    first = spark.range(3)
    sinks.write_parquet(first, path)
    with pytest.raises(Exception):
        sinks.write_parquet(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
    sinks.write_parquet(spark.range(5), path, replace=True)
    assert spark.read.parquet(path).count() == 5


def test_json_lines_round_trip_keeps_odd_text(spark):
    from assayline.operators import sinks
    from assayline.schemas import RECORD_SCHEMA
    from tests.compare import rows_of

    # Made-up records with odd text: blanks, empty strings, non-ASCII, nulls and a repeated row.
    rows = [
        (1, " MOL1 ", "", "ASYé", "ic50", " 12.5 ", "µM", None, "DOC一"),
        (1, " MOL1 ", "", "ASYé", "ic50", " 12.5 ", "µM", None, "DOC一"),
        (None, None, None, None, None, None, None, None, None),
        (2, 'M"2', "T\\2", "A\n2", "Ki", "n/a", "nM", "NaN", ""),
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    path = f"{run_dir(spark, 'json_odd')}/records"
    sinks.write_json_lines(df, path)
    assert rows_of(sinks.read_json_lines(spark, path)) == rows_of(df)


def test_cut_off_and_undecodable_replies_are_classified(monkeypatch):
    class Response:
        status = 200

        def __init__(self, read):
            self.read = read

        def __enter__(self):
            return self

        def __exit__(self, *error):
            return False

    def cut_off():
        raise http.client.IncompleteRead(b"{")

    for read, kind in ((cut_off, "connection_error"), (lambda: b"\xff{}", "invalid_json"), (lambda: b"{}", "ok")):
        monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout, read=read: Response(read))
        assert urllib_get("http://feed.invalid", 1.0).kind == kind
