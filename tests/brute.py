"""Plain-Python versions of the page and feed jobs, for checking on small tables."""

from __future__ import annotations

import json
from collections import defaultdict

TEXT_FIELDS = (
    "molecule_id",
    "target_id",
    "assay_id",
    "standard_type",
    "standard_value",
    "standard_units",
    "log_potency",
    "document_id",
)


class _Num(str):
    """A JSON number kept as the text the body wrote."""

    is_int = False


class _Int(_Num):
    is_int = True


def parse(body):
    """The body as an object, or None when it is not one JSON object."""
    try:
        obj = json.loads(body, parse_int=_Int, parse_float=_Num)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def usable(body) -> bool:
    obj = parse(body)
    return obj is not None and isinstance(obj.get("activities"), list)


def record_count(body):
    return len(parse(body)["activities"]) if usable(body) else None


def problem(body):
    obj = parse(body)
    if obj is None:
        return "unparsable"
    if not isinstance(obj.get("activities"), list):
        return "missing_records"
    return None


def latest_copies(landed_rows):
    best = {}
    for r in landed_rows:
        k = (r["feed_id"], r["page_no"])
        key = (r["landed_at"], r["body"])
        if k not in best or key > (best[k]["landed_at"], best[k]["body"]):
            best[k] = r
    return best


def normalize(landed_rows):
    out = []
    for (feed, page), r in latest_copies(landed_rows).items():
        if not usable(r["body"]):
            continue
        for pos, rec in enumerate(parse(r["body"])["activities"], start=1):
            rec = rec if isinstance(rec, dict) else {}
            aid = rec.get("activity_id")
            row = [feed, page, pos, int(aid) if isinstance(aid, _Int) else None]
            for f in TEXT_FIELDS:
                v = rec.get(f)
                v = str(v) if isinstance(v, str) else None
                if f == "standard_type" and v is not None:
                    v = v.upper()
                row.append(v)
            out.append(tuple(row))
    return out


def fetch_outcome(replies, max_attempts=3):
    """replies: sorted list of (kind, status, latency) for attempts 1..k."""
    if not replies:
        return None
    attempts, slept, wait = 0, 0, 0
    for n in range(1, max_attempts + 1):
        kind, status, latency = replies[min(n, len(replies)) - 1]
        attempts = n
        wait += latency or 0
        retryable = kind in ("connection_error", "timeout") or (kind == "http_error" and status is not None and status >= 500)
        if not retryable or n == max_attempts:
            break
        slept += 2 * 2 ** (n - 1)
    return {
        "attempts": attempts,
        "outcome": "ok" if kind == "ok" else "failed",
        "last_reply_kind": kind,
        "http_status": status,
        "sleep_seconds": slept,
        "wait_ms": wait + 1000 * slept,
    }


def replies_by_page(reply_rows):
    grouped = defaultdict(dict)
    for r in reply_rows:
        grouped[(r["feed_id"], r["page_no"])][r["attempt_no"]] = (r["reply_kind"], r["http_status"], r["latency_ms"])
    return {k: [v[a] for a in sorted(v)] for k, v in grouped.items()}


def walk(feed_rows, reply_rows, landed_rows=None):
    """Sequential walk of every feed: one dict per requested page (and reused pages)."""
    bodies = {(r["feed_id"], r["page_no"]): r["body"] for r in feed_rows}
    limits = {r["feed_id"]: r["page_limit"] for r in feed_rows}
    replies = replies_by_page(reply_rows)
    valid = {}
    for r in sorted(landed_rows or [], key=lambda r: (r["landed_at"], r["body"])):
        if usable(r["body"]):
            valid[(r["feed_id"], r["page_no"])] = record_count(r["body"])
    out = []
    for feed, limit in limits.items():
        page = 1
        while True:
            key = (feed, page)
            if key in valid:
                n = valid[key]
                out.append({"feed_id": feed, "page_no": page, "source": "reused", "record_count": n})
                if n < limit:
                    break
                page += 1
                continue
            res = fetch_outcome(replies.get(key, []))
            body = bodies.get(key)
            ok = res is not None and res["outcome"] == "ok" and body is not None and usable(body)
            row = dict(res or {"attempts": 0, "sleep_seconds": 0, "last_reply_kind": None, "http_status": None})
            row.update(feed_id=feed, page_no=page, page_offset=(page - 1) * limit, source="requested",
                       outcome="landed" if ok else "failed", record_count=record_count(body) if ok else None,
                       body=body if ok else None, page_limit=limit)
            out.append(row)
            if not ok or row["record_count"] < limit:
                break
            page += 1
    return out
