"""Small hand-built inputs for the number rule, the checks, the retry rule and Silver typing."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayline.functions.measures import out_of_range, parse_error, parse_number, value_negative
from assayline.operators import quality, retry
from assayline.plans import records
from assayline.schemas import RECORD_SCHEMA


@pytest.mark.parametrize(
    "text, expected",
    [
        ("25.5", 25.5),
        (" 1.5 ", 1.5),
        ("\t2\n", 2.0),
        ("-3e2", -300.0),
        ("1.", 1.0),
        (".5", 0.5),
        ("+7", 7.0),
        ("NaN", "nan"),
        ("-nan", "nan"),
        ("inf", math.inf),
        ("-Infinity", -math.inf),
        ("INF", math.inf),
        ("", None),
        ("   ", None),
        (">10000", None),
        ("<0.1", None),
        ("1,200", None),
        ("n/a", None),
        ("ND", None),
        ("1d", None),
        ("1_000", None),
        ("0x1p3", None),
        (None, None),
    ],
)
def test_number_rule(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_number("t").alias("v"), parse_error("t").alias("e")
    ).first()
    if expected == "nan":
        assert math.isnan(row["v"])
    else:
        assert row["v"] == expected
    assert row["e"] is (text is not None and expected is None)


def _generated_records(n: int = 400, seed: int = 11) -> list[tuple]:
    """Invented records with ids, types and measurements drawn from fixed lists, good and bad."""
    rng = random.Random(seed)
    numbers = ["0.25", "-4", " 8e1 ", "17.", "", "~3", "2,5", "NaN", None]
    return [
        (
            rng.choice([None, None, None, *range(n // 2)]),
            rng.choice(["", "mol", None]),
            rng.choice(["tgt", None]),
            "assay",
            rng.choice(["Kd", " ec50", "iC50", None]),
            rng.choice(numbers),
            "uM",
            rng.choice(numbers),
            "paper",
        )
        for _ in range(n)
    ]


def _is_number(text: str | None) -> bool:
    return text is not None and text.strip() in ("0.25", "-4", "8e1", "17.", "NaN")


def test_checks_agree_with_plain_python(spark):
    rows = _generated_records()
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    bad = {c: sum(r[i] is not None and not _is_number(r[i]) for r in rows) for c, i in (("standard_value", 5), ("log_potency", 7))}
    for column, expected in bad.items():
        assert quality.check_numeric(df, [column]).first()["violations"] == expected > 0
    assert quality.check_required(df).first()["violations"] == sum(None in r[:3] for r in rows)
    repeated = [k for k, n in Counter(r[0] for r in rows).items() if n > 1]
    assert None in repeated
    assert quality.check_duplicate_keys(df).first()["violations"] == len(repeated)


REPLY_SCHEMA = "feed_id bigint, page_no bigint, attempt_no int, reply_kind string, http_status int, latency_ms int"


@pytest.mark.parametrize(
    "script, attempts, sleeps, outcome",
    [
        ([("ok", 200)], 1, 0, "ok"),
        ([("connection_error", None), ("connection_error", None), ("ok", 200)], 3, 6, "ok"),
        ([("timeout", None), ("timeout", None), ("ok", 200)], 3, 6, "ok"),
        ([("http_error", 500), ("ok", 200)], 2, 2, "ok"),
        ([("http_error", 400)], 1, 0, "failed"),
        ([("http_error", 429), ("ok", 200)], 1, 0, "failed"),
        ([("timeout", None)], 3, 6, "failed"),
        ([("invalid_json", 200), ("ok", 200)], 1, 0, "failed"),
    ],
)
def test_retry_rule(spark, script, attempts, sleeps, outcome):
    rows = [(1, 1, n, kind, status, 100) for n, (kind, status) in enumerate(script, start=1)]
    got = retry.outcomes(spark.createDataFrame(rows, REPLY_SCHEMA)).first()
    assert (got["attempts"], got["sleep_seconds"], got["outcome"]) == (attempts, sleeps, outcome)
    assert got["wait_ms"] == 100 * attempts + 1000 * sleeps


def test_gate_report_marks_first_failure(spark):
    # Made-up records: a null id, an unparsable value and an unparsable potency.
    df = spark.createDataFrame(
        [(None, "M", "T", "A", "IC50", "x", "nM", "5", "D"), (2, "M", "T", "A", "IC50", "1", "nM", ">7", "D")], RECORD_SCHEMA
    )
    report = {r["check"]: r for r in quality.gate_report(df).collect()}
    assert report["value_numeric"]["first_failure"] and not report["value_numeric"]["passed"]
    assert not report["potency_numeric"]["first_failure"] and report["potency_numeric"]["violations"] == 1
    assert report["duplicate_ids"]["passed"]


def test_nan_counts_above_every_number(spark):
    df = spark.createDataFrame([(float("nan"),), (0.0,), (14.0,), (None,), (-1.0,)], "v double")
    got = df.select(out_of_range(F.col("v")).alias("o"), value_negative(F.col("v")).alias("n")).collect()
    assert [r["o"] for r in got] == [True, False, False, None, True]
    assert [r["n"] for r in got] == [False, False, False, None, True]


def test_gate_job_can_raise(spark, data_root):
    with pytest.raises(quality.QualityGateError):
        records.quality_gate(spark, f"{data_root}/sf0.001", raise_on_failure=True)
