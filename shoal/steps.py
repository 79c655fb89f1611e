"""Saved steps of iterative jobs: tables in the shared checkpoint folder that cut lineage."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoal.session import checkpoint_dir


_MADE: list[str] = []   # folders of this process that still hold a step


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def clear_steps(spark: SparkSession) -> None:
    """Delete all steps that this process has saved. Call it once the results that were computed from
    them are written; tables that still read a step can't be used any more."""
    while _MADE:
        _delete(spark, _MADE.pop())


class Steps:
    """Saves the successive states of one iterative job as Parquet tables.

    A saved table starts a new plan with its real size. `DataFrame.checkpoint()` instead hands on
    the estimated size of the plan that made it, and over many joins that estimate grows without
    bound. Saving a step deletes the step before it, which only this object can have written. The
    last one stays, as results read it, until `clear_steps`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark)}/steps-{uuid4().hex}"
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df`, delete the step before and return the written table."""
        self.count += 1
        if self.folder not in _MADE:
            _MADE.append(self.folder)
        df.write.parquet(f"{self.folder}/{self.count}")
        if self.count > 1:
            _delete(self.spark, f"{self.folder}/{self.count - 1}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{self.count}")
