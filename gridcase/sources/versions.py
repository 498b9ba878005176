"""Tables that are replaced part by part, without ever being half written.

Every write adds a version: new files beside the old ones. Then one small file in
the manifest says which parts (a case, or a case's year) the version holds, for
all its tables at once. Readers take each part from its latest listed version, so
a write that stops early changes nothing, and one that is repeated replaces
its own rows.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcase.operators.results import spread
from gridcase.session import stored
from gridcase.sources.writers import path_exists

MANIFEST = "manifest"


def is_versioned(spark: SparkSession, root: str) -> bool:
    return path_exists(spark, os.path.join(root, MANIFEST))


def _manifest(spark: SparkSession, root: str, keys: str) -> DataFrame:
    """Listed parts (columns ``keys``, as DDL) from the last version on that replaced everything."""
    listed = spark.read.schema(f"{keys}, version string, whole boolean").parquet(os.path.join(root, MANIFEST))
    last = listed.filter("whole").agg(F.max("version")).first()[0]
    return listed if last is None else listed.filter(F.col("version") >= last)


class NewVersion:
    """A version in the making: ``write`` its tables, then ``publish`` its parts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        number = 0
        if is_versioned(spark, root):
            listed = spark.read.schema("version string").parquet(os.path.join(root, MANIFEST))
            number = int((listed.agg(F.max("version")).first()[0] or "0").split("-")[0])
        self.name = f"{number + 1:09d}-{uuid4().hex[:12]}"  # two writers at once never share a name

    def path(self, table: str) -> str:
        return os.path.join(self.root, table, f"version={self.name}")

    def write(self, table: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """``partition_by`` also gathers the rows of a partition into few files."""
        rows = rows.hint("rebalance", *partition_by) if partition_by else rows
        rows.write.partitionBy(*partition_by).parquet(self.path(table))

    def publish(self, parts: DataFrame, whole: bool = False) -> None:
        """Makes the version current for ``parts``; ``whole`` ends all other parts.

        The manifest file appears in one step, so readers see all tables change at once.
        """
        listed = parts.distinct().select("*", F.lit(self.name).alias("version"), F.lit(whole).alias("whole"))
        listed.coalesce(1).write.mode("append").parquet(os.path.join(self.root, MANIFEST))


def read_current(spark: SparkSession, root: str, table: str, schema: str, keys: str) -> DataFrame:
    """The current rows of ``table``, which has the columns ``schema``.

    ``keys`` (DDL) are the columns that name a part, as published. Where nothing is
    published yet there are no rows.
    """
    if not is_versioned(spark, root):
        return spark.createDataFrame([], schema)
    listed = _manifest(spark, root, keys)
    names = [c for c in listed.columns if c not in ("version", "whole")]
    current = listed.groupBy(*names).agg(F.max("version").alias("version"))
    used = listed.agg(F.count("*").alias("n"), F.count_distinct(F.struct(*names)).alias("parts"), F.collect_set("version").alias("versions")).first()
    rows = (spark.read.schema(f"{schema}, version string").parquet(os.path.join(root, table))
            .filter(F.col("version").isin(used.versions)))
    columns = [c for c in rows.columns if c != "version"]
    if used.n > used.parts:  # some parts have been replaced
        rows = rows.join(current, [*names, "version"], "left_semi")
    return rows.select(*columns)


def merge_greatest(spark: SparkSession, root: str, table: str, schema: str, keys: str,
                   rows: DataFrame, cell: list[str], rank: list[str], quarantine: DataFrame | None = None) -> None:
    """Merges ``rows`` into ``table``: of each ``cell`` the row with the greatest ``rank`` stays.

    ``cell`` and ``rank`` are all columns of the table, and ``cell`` includes the
    ``keys`` of its parts. Only parts that ``rows`` touches are read and written again. As the greatest row
    doesn't depend on order, merging rows twice, late or in other portions gives
    the same table. Rows of ``quarantine`` are kept with the version.
    """
    rows = stored(rows.select(*cell, *rank))
    names = [field.split()[0] for field in keys.split(", ")]
    touched = rows.select(*names).distinct()
    current = read_current(spark, root, table, schema, keys).join(touched, names, "left_semi")
    merged = spread(rows.unionByName(current.select(*cell, *rank)), cell).groupBy(*cell).agg(F.max(F.struct(*rank)).alias("kept")).select(*cell, "kept.*")
    version = NewVersion(spark, root)
    version.write(table, merged, tuple(names))
    if quarantine is not None:
        version.write("quarantine", quarantine)
    version.publish(touched)
