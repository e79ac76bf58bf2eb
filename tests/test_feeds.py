"""Page and feed jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from assayline.plans import feeds
from assayline.schemas import LANDED_SCHEMA
from assayline.sources.workspace import run_dir
from tests import brute
from tests.compare import rows_of

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _as_counter(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_pages_matches_json_module(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = _as_counter(feeds.normalize_pages(spark, d))
    assert got == Counter(brute.normalize(_rows(d, "landed_pages")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_page_scan_problems_and_counts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = _as_counter(feeds.raw_page_scan(spark, d), ["feed_id", "page_no", "landed_at", "record_count", "problem"])
    distinct = {tuple(sorted(r.items())) for r in _rows(d, "landed_pages")}
    expected = Counter()
    for items in distinct:
        r = dict(items)
        expected[(r["feed_id"], r["page_no"], r["landed_at"], brute.record_count(r["body"]), brute.problem(r["body"]))] += 1
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_pages(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    landed = _rows(d, "landed_pages")
    pages = {}
    for r in landed:
        pages.setdefault((r["feed_id"], r["page_no"]), []).append(brute.usable(r["body"]))
    expected = {(f, p, "bad_body") for (f, p), ok in pages.items() if not any(ok)}
    top = {}
    for f, p in pages:
        top[f] = max(top.get(f, 0), p)
    for f, hi in top.items():
        expected |= {(f, p, "gap") for p in range(1, hi) if (f, p) not in pages}
    got = set(_as_counter(feeds.validate_pages(spark, d)))
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_pending_and_resume(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    served = _rows(d, "feed_pages")
    landed = _rows(d, "landed_pages")
    copies = {}
    for r in landed:
        copies.setdefault((r["feed_id"], r["page_no"]), []).append(r)
    expected_pending = set()
    for r in served:
        k = (r["feed_id"], r["page_no"])
        if not any(brute.usable(c["body"]) for c in copies.get(k, [])):
            expected_pending.add((*k, r["page_offset"], "never_landed" if k not in copies else "invalid_copy"))
    assert set(_as_counter(feeds.pending_pages(spark, d))) == expected_pending

    chosen = {}
    for k, rows in copies.items():
        good = [c for c in rows if brute.usable(c["body"])]
        if good:
            chosen[k] = brute.record_count(max(good, key=lambda c: (c["landed_at"], c["body"]))["body"])
    limits = {r["feed_id"]: r["page_limit"] for r in served}
    expected_resume = set()
    for f, limit in limits.items():
        p = 1
        while (f, p) in chosen and chosen[(f, p)] >= limit:
            p += 1
        done = (f, p) in chosen
        expected_resume.add((f, p, (p - 1) * limit, done))
    assert set(_as_counter(feeds.resume_point(spark, d))) == expected_resume


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_paged_scan_walks_to_first_short_page(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    walked = brute.walk(_rows(d, "feed_pages"), _rows(d, "feed_replies"))
    expected = Counter(
        (w["feed_id"], w["page_no"], w["page_offset"], w["record_count"], w["record_count"] < w["page_limit"], w["body"])
        for w in walked
        if w["outcome"] == "landed"
    )
    assert _as_counter(feeds.paged_scan(spark, d)) == expected


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_ingest_requests_only_missing_pages(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    walked = brute.walk(_rows(d, "feed_pages"), _rows(d, "feed_replies"), _rows(d, "landed_pages"))
    cols = ["feed_id", "page_no", "page_offset", "outcome", "attempts", "sleep_seconds", "last_reply_kind", "http_status", "record_count"]
    expected = Counter(tuple(w[c] for c in cols) for w in walked if w["source"] == "requested")
    assert _as_counter(feeds.ingest_feed(spark, d), cols) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_record_counts_total_row(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    chosen = brute.latest_copies(_rows(d, "landed_pages"))
    per_feed = {}
    for (f, _), r in chosen.items():
        n = brute.record_count(r["body"])
        acc = per_feed.setdefault(f, [0, 0, 0, 0])
        acc[0] += 1
        if n is not None:
            acc[1] += 1
            acc[2] += n
            acc[3] += n < r["page_limit"]
    expected = {(f, *v) for f, v in per_feed.items()}
    expected.add((None, *[sum(v[i] for v in per_feed.values()) for i in range(4)]))
    assert set(_as_counter(feeds.page_record_counts(spark, d))) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_drift(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    chosen = brute.latest_copies(_rows(d, "landed_pages"))
    served = {(r["feed_id"], r["page_no"]): r["body"] for r in _rows(d, "feed_pages")}

    def ids(body):
        return {int(a["activity_id"]) for a in brute.parse(body)["activities"] if isinstance(a, dict) and isinstance(a.get("activity_id"), brute._Int)}

    expected = set()
    for k, r in chosen.items():
        if k in served and brute.usable(r["body"]) and brute.usable(served[k]):
            a, b = ids(r["body"]), ids(served[k])
            if a != b:
                expected.add((*k, len(a - b), len(b - a), len(a & b)))
    assert set(_as_counter(feeds.feed_drift(spark, d))) == expected


def test_feed_health_report_matches_parts(spark, data_root):
    d = f"{data_root}/sf0.01"
    report = {r["feed_id"]: r for r in feeds.feed_health_report(spark, d).collect()}
    served = _rows(d, "feed_pages")
    assert set(report) == {r["feed_id"] for r in served}
    replies = brute.replies_by_page(_rows(d, "feed_replies"))
    for f, row in report.items():
        pages = [r for r in served if r["feed_id"] == f]
        assert row["total_pages"] == len(pages)
        assert row["pending"] == row["total_pages"] - row["landed_valid"]
        outcomes = [brute.fetch_outcome(v) for (ff, _), v in replies.items() if ff == f]
        assert row["failing_pages"] == sum(o["outcome"] == "failed" for o in outcomes)
        assert row["retried_pages"] == sum(o["attempts"] > 1 for o in outcomes)
        assert row["sleep_seconds"] == sum(o["sleep_seconds"] for o in outcomes)
        assert row["records_served"] == sum(brute.record_count(r["body"]) or 0 for r in pages)


def test_normalize_keeps_null_elements_and_skips_empty_pages(spark):
    when = dt.datetime(2026, 4, 1)
    # Made-up landings: an empty page, a page with a null element, a page without records.
    rows = [
        (1, 1, 0, 2, when, '{"activities": []}'),
        (1, 2, 2, 2, when, '{"activities": [null, {"activity_id": 7, "standard_value": 2.50}]}'),
        (1, 3, 4, 2, when, '{"page_meta": {}}'),
    ]
    landed = spark.createDataFrame(rows, "feed_id bigint, page_no bigint, page_offset bigint, page_limit int, landed_at timestamp_ntz, body string")
    out = run_dir(spark, "normalize_edge")
    got = sorted((r["page_no"], r["record_pos"], r["activity_id"], r["standard_value"]) for r in feeds.normalize_landed(spark, landed, out).collect())
    assert got == [(2, 1, None, None), (2, 2, 7, "2.50")]
    assert [r["page_no"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == [3]


def test_feed_to_gold_reaches_gold_and_repeats(spark, data_root):
    gold = feeds.feed_to_gold(spark, f"{data_root}/sf0.01")
    assert gold.columns == ["assay_id", "target_id", "molecule_ids", "count_distinct_mol_id", "avg_standard_value"]
    assert gold.count() == gold.select("assay_id", "target_id").distinct().count() > 0
    assert rows_of(feeds.feed_to_gold(spark, f"{data_root}/sf0.01")) == rows_of(gold)


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_served_record_has_one_fate(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = feeds.record_fates(spark, d).collect()
    served = {
        (r["feed_id"], int(a["activity_id"]))
        for r in _rows(d, "feed_pages")
        if brute.usable(r["body"])
        for a in brute.parse(r["body"])["activities"]
        if isinstance(a, dict) and isinstance(a.get("activity_id"), brute._Int)
    }
    assert Counter((r["feed_id"], r["activity_id"]) for r in got) == Counter(served)
    landed = {row[3] for row in brute.normalize(_rows(d, "landed_pages"))}
    assert all((r["fate"] == "not_landed") == (r["activity_id"] not in landed) for r in got)


def test_fates_by_rule(spark):
    def record(i, value="5", kind="ic50", molecule="M1", potency=None):
        fields = {"activity_id": i, "molecule_id": molecule, "target_id": "T", "assay_id": "A", "standard_type": kind,
                  "standard_value": value, "standard_units": "nM", "log_potency": potency}
        return {k: v for k, v in fields.items() if v is not None}

    records = [record(1), record(2, kind="Ki"), record(3, value="five"), record(4, potency="high"), record(5, molecule=None),
               record(6), record(6, value="7"), record(7), record(7, value="x"), record(1)]
    body = lambda rows: json.dumps({"page_meta": {}, "activities": rows})
    served = [(1, 1, body([record(i) for i in range(1, 9)])), (2, 1, body([record(1), {"activity_id": None}])), (2, 2, "{")]
    first, second = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    landed = [(9, 1, 0, 5, first, body([record(8)])), (9, 1, 0, 5, second, body(records))] * 2
    got = feeds.trace_records(
        spark.createDataFrame(served, "feed_id bigint, page_no bigint, body string"),
        spark.createDataFrame(landed, LANDED_SCHEMA),
        run_dir(spark, "fates"),
    )
    fates = ["in_gold", "silver_only", "bad_value", "bad_log_potency", "missing_id", "duplicate_id", "bad_value", "not_landed"]
    assert sorted(tuple(r) for r in got.collect()) == [*((1, i, f) for i, f in enumerate(fates, 1)), (2, 1, "in_gold")]
