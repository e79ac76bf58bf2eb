"""Finding personal data in texts with column expressions only.

Regular expressions propose spans, validators confirm them (value ranges,
digit counts, the Luhn sum of card numbers, the mod-97 remainder of account
numbers) and words close by raise a span's score. Email addresses, IP
addresses, cards and international phone numbers that pass their validator are
always reported; account and social security numbers need the minimum score.

Everything happens inside a row: no shuffle, whatever the size of the table.
The patterns are written so that a scan stays linear in the text's length: a
run of characters is only tried from its first character.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.sources.tables import read_table

SPAN = "struct<kind:string,start:int,end:int,score:double>"
# Code points of context read on each side of a span.
CONTEXT_CHARS = 40
MIN_SCORE = 0.6


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """True when a string of digits has a Luhn sum divisible by ten."""
    values = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda v, i: F.when(i % 2 == 0, v).when(v > 4, 2 * v - 9).otherwise(2 * v))
    return F.aggregate(doubled, F.lit(0), lambda a, v: a + v) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """True when an international account number leaves the remainder 1 modulo 97."""
    compact = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))
    letters = F.split(turned, "(?<=.)(?=.)")
    # A letter counts as two digits: A is 10, Z is 35.
    remainder = F.aggregate(
        letters,
        F.lit(0),
        lambda a, c: F.when(F.ascii(c) >= 65, (a * 100 + F.ascii(c) - 55) % 97).otherwise((a * 10 + F.ascii(c) - 48) % 97),
    )
    return remainder == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: where it may be, what confirms it, what its surroundings say."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    base: bool = True


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda hit: F.lit(True),
        0.9,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda hit: hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        0.6,
        r"\bip\b|address|host|server|login",
    ),
    # A whole run of digits with single blanks or hyphens between them, 16 to 19 digits long.
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,18}+(?![ -]?[0-9])",
        lambda hit: passes_luhn(_digits(hit)),
        0.8,
        "card|credit|visa|master|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda hit: F.length(_digits(hit)).between(8, 15),
        0.7,
        "phone|tel|call|mobile|fax",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        passes_mod97,
        0.7,
        "iban|account|bank|transfer",
        base=False,
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda hit: ~hit.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.3,
        r"\bssn\b|social|security number|tax id",
        base=False,
    ),
)


def find_kind(text: Column, hits: Column, kind: Kind) -> Column:
    """Array of SPAN for the confirmed ``hits`` of one kind; positions are code points, end exclusive."""
    # The pieces between the matches give the positions and the context.
    gaps = F.split(text, kind.pattern, -1)
    parts = F.transform(
        F.arrays_zip(gaps.alias("gap"), F.slice(gaps, 2, F.size(gaps)).alias("next"), hits.alias("hit")),
        lambda p: F.struct(
            F.length(p["gap"]).alias("gap"),
            F.coalesce(F.length(p["hit"]), F.lit(0)).alias("n"),
            (p["hit"].isNotNull() & kind.valid(p["hit"])).alias("valid"),
            F.lower(F.concat_ws(" ", F.right(p["gap"], F.lit(CONTEXT_CHARS)), F.left(p["next"], F.lit(CONTEXT_CHARS))))
            .rlike(kind.context)
            .alias("near"),
        ),
    )
    start = lambda acc, p: acc["at"] + p["gap"]
    score = lambda p: F.when(p["near"], F.lit(min(1.0, kind.score + 0.3))).otherwise(F.lit(kind.score))
    keep = lambda p: p["valid"] if kind.base else p["valid"] & (score(p) >= MIN_SCORE)
    span = lambda acc, p: F.struct(
        F.lit(kind.name).alias("kind"),
        start(acc, p).alias("start"),
        (start(acc, p) + p["n"]).alias("end"),
        score(p).alias("score"),
    )
    return F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
        lambda acc, p: F.struct(
            (start(acc, p) + p["n"]).alias("at"),
            F.when(keep(p), F.concat(acc["spans"], F.array(span(acc, p)))).otherwise(acc["spans"]).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``, an array of {kind, start, end, score}, by kind in the order of KINDS, then start.

    A null text counts as empty and has no spans. Columns of the input that
    have the names this function uses are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    hits = {f"_hits_{k.name}": F.regexp_extract_all(whole, F.lit(k.pattern), F.lit(0)) for k in KINDS}
    empty = F.array().cast(f"array<{SPAN}>")
    found = [
        F.when(F.size(f"_hits_{k.name}") == 0, empty).otherwise(find_kind(whole, F.col(f"_hits_{k.name}"), k))
        for k in KINDS
    ]
    return docs.withColumns(hits).withColumn("personal_data", F.concat(*found)).drop(*hits)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many emails, IP addresses, cards and phones it holds, and where all spans are."""
    base = [k.name for k in KINDS if k.base]
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    return found.select("doc_id", "personal_data").select(
        "doc_id",
        *[_count(spans, kind).alias(f"n_{kind}") for kind in base],
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )
