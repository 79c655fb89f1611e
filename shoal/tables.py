"""Reading the input tables: one Parquet file or folder per table under a base folder."""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str,
               min_partitions: int | None = None) -> DataFrame:
    """Read table `name` from `base_dir/name.parquet`.

    A scan split into fewer tasks than the cluster's default parallelism (for example a single
    file with one row group) is spread round-robin over that many partitions, so the per-row
    parsing that follows uses every core. Large inputs already have more splits and are left
    as they are. Filters and column pruning still reach the scan through the repartition.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    try:
        want = min_partitions or spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without RDD access (Spark Connect) read the table as it is split.
        return df
    if splits < want:
        df = df.repartition(want)
    return df
