"""Table writers shared by the jobs.

Tables are Parquet folders. A partitioned table is rewritten one partition
at a time (dynamic partition overwrite), so a rerun replaces exactly the
partitions it produces and never appends a second copy; Spark's commit
protocol makes each write visible only when its job commits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridcase.session import job_dir


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for.

    A rebalance on the partition columns lets adaptive execution gather each
    table partition into few files and split one that is too large for a task.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def stage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the work folder and read it back.

    Used where a job must read and rewrite the same table: the staged copy
    cuts the lineage to the table being replaced.
    """
    path = job_dir(spark, "staging", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
