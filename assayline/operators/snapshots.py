"""Versioned snapshots of a table: append, read as of, history, changes.

A snapshot table holds every version ever written, as full copies, laid
out by ``snapshot_version`` so reading one version touches only its folder.
Appends add a new version folder and never touch earlier ones. It assumes
one writer at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.schemas import SILVER_COLUMNS, SNAPSHOT_TIME, SNAPSHOT_VERSION
from assayline.sources.tables import read_parquet_if_present


class SnapshotTable:
    """Earlier versions (``base``, possibly read-only) plus versions appended at ``path``."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None, columns=SILVER_COLUMNS):
        self.spark = spark
        self.path = path
        self.base = base
        self.columns = list(columns)

    def _appended(self) -> DataFrame | None:
        return read_parquet_if_present(self.spark, self.path)

    def read(self) -> DataFrame:
        cols = [SNAPSHOT_VERSION, SNAPSHOT_TIME, *self.columns]
        parts = [p.select(*cols) for p in (self.base, self._appended()) if p is not None]
        if not parts:
            raise ValueError("the snapshot table holds no version")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def latest(self) -> tuple[int, dt.datetime]:
        """Greatest version and greatest write time, from one small aggregate."""
        row = self.read().agg(F.max(SNAPSHOT_VERSION).alias("v"), F.max(SNAPSHOT_TIME).alias("t")).first()
        if row is None or row["v"] is None:
            raise ValueError("the snapshot table holds no version")
        return int(row["v"]), row["t"]

    def append(self, rows: DataFrame, latest: tuple[int, dt.datetime] | None = None, also=()) -> int:
        """Write ``rows`` as version greatest + 1, timed after every earlier write.

        ``latest`` is what :meth:`latest` returned, if nothing was appended
        since; the history is then not read again. Columns named in ``also``
        are stored beside the table's own: :meth:`appended` returns them,
        :meth:`read` leaves them out.
        """
        version, last = latest or self.latest()
        # Clock times of the session's zone throughout, as text so that no
        # other zone gets between.
        after_last = F.lit(last.isoformat(sep=" ")).cast("timestamp_ntz") + F.expr("INTERVAL 0.000001 SECOND")
        new = rows.select(*self.columns, *also).withColumns(
            {
                SNAPSHOT_VERSION: F.lit(version + 1).cast("long"),
                SNAPSHOT_TIME: F.greatest(F.localtimestamp(), after_last),
            }
        )
        new.write.mode("append").partitionBy(SNAPSHOT_VERSION).parquet(self.path)
        return version + 1

    def appended(self, version: int, also=()) -> DataFrame:
        """Rows of a version written by :meth:`append`, with the further columns stored for it."""
        return self.spark.read.parquet(f"{self.path}/{SNAPSHOT_VERSION}={version}").select(*self.columns, *also)

    def as_of(self, version: int) -> DataFrame:
        return as_of(self.read(), version)


def as_of(history: DataFrame, version: int) -> DataFrame:
    """Rows of one version without the version columns; an absent version fails."""
    rows = history.where(F.col(SNAPSHOT_VERSION) == F.lit(version))
    if rows.select(SNAPSHOT_VERSION).limit(1).isEmpty():
        raise ValueError(f"snapshot version {version} does not exist")
    return rows.select(*SILVER_COLUMNS)


def history_summary(history: DataFrame) -> DataFrame:
    """One row per version: its write time and row count."""
    return history.groupBy(SNAPSHOT_VERSION).agg(
        F.max(SNAPSHOT_TIME).alias(SNAPSHOT_TIME), F.count(F.lit(1)).alias("rows")
    )


def versions_with_previous(history: DataFrame) -> DataFrame:
    """The versions v whose version v - 1 exists too: at most one row per write."""
    versions = history.select(SNAPSHOT_VERSION).distinct()
    following = versions.select((F.col(SNAPSHOT_VERSION) + 1).alias(SNAPSHOT_VERSION))
    return versions.join(following, SNAPSHOT_VERSION, "left_semi")


def changes(history: DataFrame, key: str = "activity_id") -> DataFrame:
    """Per version v with a version v - 1: keys added, removed or changed.

    Each version is joined with the previous one on (version, key); a key
    is unique within a version, so no join key is hot. Values compare
    null-safe, and NaN equals NaN.
    """
    value_cols = [c for c in SILVER_COLUMNS if c != key]
    cur = history.select(SNAPSHOT_VERSION, key, F.struct(*value_cols).alias("_cur"))
    prev = history.select(
        (F.col(SNAPSHOT_VERSION) + 1).alias(SNAPSHOT_VERSION), key, F.struct(*value_cols).alias("_prev")
    )
    # One row per version that has a predecessor: small enough to broadcast.
    joined = cur.join(prev, [SNAPSHOT_VERSION, key], "full_outer").join(
        F.broadcast(versions_with_previous(history)), SNAPSHOT_VERSION, "left_semi"
    )
    differs = ~F.col("_cur").eqNullSafe(F.col("_prev"))
    change = (
        F.when(F.col("_prev").isNull(), F.lit("added"))
        .when(F.col("_cur").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return joined.select(SNAPSHOT_VERSION, key, change.alias("change")).where(F.col("change").isNotNull())
