"""Steps of a job whose results outlive a restart."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assayline.sources.tables import read_parquet_if_present


class Steps:
    """Stored results of a job's named steps, under a folder of its own.

    A step is computed and written once; its table also cuts the lineage.
    With ``restartable``, finished steps are recorded, so a job that starts
    again with the same folder reads them instead of computing them again. A
    step that was cut off leaves an unused table behind and is computed anew.
    """

    def __init__(self, spark: SparkSession, folder: str, restartable: bool = False):
        self.spark, self.folder, self.restartable = spark, folder, restartable
        found = read_parquet_if_present(spark, f"{folder}/finished") if restartable else None
        self.finished = {} if found is None else {r["step"]: r["path"] for r in found.collect()}
        self.earlier = frozenset(self.finished)

    def table(self, step: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The result of a step, from storage where it is finished."""
        if step not in self.finished:
            path = f"{self.folder}/{step}/{uuid.uuid4().hex[:12]}"
            make().write.parquet(path)
            self._finish(step, path)
        return self.spark.read.parquet(self.finished[step])

    def _finish(self, step: str, path: str) -> None:
        self.finished[step] = path
        if self.restartable:
            record = self.spark.createDataFrame([(step, path)], "step string, path string")
            record.coalesce(1).write.mode("append").parquet(f"{self.folder}/finished")
