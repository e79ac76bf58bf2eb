"""Declared schemas for records, pages, Silver and Gold.

Measurements are read as text so that values which do not parse survive
until the quality checks count them; Silver casts the two measurement
columns to double once the gate has passed.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine record fields, in table order.
RECORD_FIELDS = (
    "activity_id",
    "molecule_id",
    "target_id",
    "assay_id",
    "standard_type",
    "standard_value",
    "standard_units",
    "log_potency",
    "document_id",
)

# Record fields other than the integer id; all are kept as text.
TEXT_FIELDS = RECORD_FIELDS[1:]

# Measurement columns that must parse as numbers.
MEASURE_FIELDS = ("standard_value", "log_potency")

# Identifiers every record must carry.
REQUIRED_IDS = ("activity_id", "molecule_id", "target_id")

RECORD_SCHEMA = T.StructType(
    [T.StructField("activity_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DoubleType() if f.name in MEASURE_FIELDS else f.dataType)
        for f in RECORD_SCHEMA.fields
    ]
)

SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

# Version columns of the snapshot table, ahead of the Silver columns.
SNAPSHOT_VERSION = "snapshot_version"
SNAPSHOT_TIME = "written_at"

PAGE_META_SCHEMA = T.StructType(
    [
        T.StructField("limit", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("next", T.StringType()),
        T.StructField("total_count", T.LongType()),
    ]
)

# A page body as the feed serves it. The corrupt-record column receives the
# text of a body that is not one complete JSON object.
CORRUPT_COLUMN = "_corrupt_body"
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("page_meta", PAGE_META_SCHEMA),
        T.StructField("activities", T.ArrayType(RECORD_SCHEMA)),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

# Only what is needed to check a body and count its records.
PAGE_SHAPE_SCHEMA = T.StructType(
    [
        T.StructField("page_meta", PAGE_META_SCHEMA),
        T.StructField("activities", T.ArrayType(T.StructType([T.StructField("activity_id", T.LongType())]))),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("assay_id", T.StringType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("molecule_ids", T.ArrayType(T.StringType())),
        T.StructField("count_distinct_mol_id", T.LongType()),
        T.StructField("avg_standard_value", T.DoubleType()),
    ]
)
