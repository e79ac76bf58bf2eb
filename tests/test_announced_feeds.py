"""Feeds ingested as they are announced, through crashes and into existing tables."""

from __future__ import annotations

import pytest

from assayline.plans import feeds
from assayline.schemas import LANDED_SCHEMA
from assayline.sources.feed import RecordedFeed
from assayline.sources.workspace import run_dir
from tests.compare import diff, rows_of


class Watched(RecordedFeed):
    """Notes which pages are requested."""

    def __init__(self, *tables):
        super().__init__(*tables)
        self.asked = []

    def fetch(self, requests):
        self.asked += [(r["feed_id"], r["page_no"]) for r in requests.select("feed_id", "page_no").collect()]
        return super().fetch(requests)


def _tables(spark, folder):
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("feed_pages", "feed_replies", "landed_pages")]


def test_landing_into_the_table_that_is_read(spark, data_root):
    served, replies, landed = _tables(spark, f"{data_root}/sf0.01")
    table = f"{run_dir(spark, 'landed')}/landed_pages"
    landed.write.parquet(table)
    columns = LANDED_SCHEMA.fieldNames()
    run = lambda name: feeds.ingest_run(
        spark, served, spark.read.parquet(table), RecordedFeed(served, replies), run_dir(spark, name), landed_sink=table
    )
    first = run("first")
    now = spark.read.parquet(table)
    assert now.columns == columns and rows_of(now) == rows_of(first["landed"]) and now.count() > landed.count()
    failed = rows_of(first["requests"].where("outcome = 'failed'").select("feed_id", "page_no"))
    assert rows_of(run("second")["requests"].select("feed_id", "page_no")) == failed
