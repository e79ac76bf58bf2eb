"""Column functions over raw page bodies (JSON text).

A body is *usable* when it parses as one JSON object whose ``activities``
key holds an array; an empty array is usable. Everything here is a built-in
expression evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.schemas import CORRUPT_COLUMN, ENVELOPE_SCHEMA, PAGE_SHAPE_SCHEMA, TEXT_FIELDS

# Spark's JSON reader re-prints a number it reads into a text field
# (1.50 becomes 1.5), so numbers of the text fields are quoted first to keep
# the text exactly as the feed wrote it.
_TEXT_FIELD_NUMBER = (
    r'("(?:' + "|".join(TEXT_FIELDS) + r')"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}\]])"
)

PROBLEM_UNPARSABLE = "unparsable"
PROBLEM_MISSING_RECORDS = "missing_records"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_text_numbers(body: str | Column) -> Column:
    """Turn JSON numbers of the text record fields into JSON strings."""
    return F.regexp_replace(_col(body), _TEXT_FIELD_NUMBER, '$1"$2"')


def parse_envelope(body: str | Column, records: bool = True) -> Column:
    """Parse a body into {page_meta, activities, _corrupt_body}.

    With ``records=False`` only the page shape is read (each record's id),
    which is enough to tell whether a body is usable and how many records
    it holds, and skips rewriting the body's numbers.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    if not records:
        return F.from_json(_col(body), PAGE_SHAPE_SCHEMA, options)
    return F.from_json(quote_text_numbers(body), ENVELOPE_SCHEMA, options)


def is_json_object(body: str | Column) -> Column:
    """True when the body is one complete JSON object and nothing else; false for null.

    Spark's parser stops at the end of the first value, so the body is parsed
    inside an object of its own: text after it then breaks that object.
    """
    wrapped = F.concat(F.lit('{"body":'), _col(body), F.lit(',"end_of_body":1}'))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    parsed = F.from_json(wrapped, "body struct<page_meta:string>, end_of_body int", options)
    return F.coalesce(parsed["body"].isNotNull() & (parsed["end_of_body"] == 1), F.lit(False))


def page_problem(body: str | Column, envelope: Column) -> Column:
    """'unparsable', 'missing_records' or null for a usable body."""
    return (
        F.when(~is_json_object(body), F.lit(PROBLEM_UNPARSABLE))
        .when(envelope["activities"].isNull(), F.lit(PROBLEM_MISSING_RECORDS))
    )


def with_page_parse(df, body: str = "body", prefix: str = "_", records: bool = True):
    """Add the parsed envelope, its problem, validity and record count.

    Adds ``{prefix}env``, ``problem``, ``valid`` and ``record_count``; the
    body is parsed once for all of them. ``records=False`` parses only the
    page shape (see :func:`parse_envelope`).
    """
    env = f"{prefix}env"
    out = df.withColumn(env, parse_envelope(body, records))
    problem = page_problem(F.col(body), F.col(env))
    return out.withColumns(
        {
            "problem": problem,
            "valid": problem.isNull(),
            "record_count": F.when(problem.isNull(), F.size(F.col(env)["activities"])),
        }
    )
