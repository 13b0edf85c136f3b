"""Tables that outlive a session, kept in one folder of any shared store.

A run writes its rows as a numbered load of each table and records the load last. A
run that died before that left no trace: readers skip loads that are not recorded,
and the next run takes the same number and replaces what was left behind.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ampline.streaming.versions import exists

LOADS = "loads"
LOAD_SCHEMA = "source_file_name string, modified_at timestamp_ntz, load bigint"


class Home:
    """The lasting tables below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, *parts: str) -> str:
        return os.path.join(self.folder, *parts)

    def loaded_files(self) -> DataFrame:
        """The files of all recorded loads, each with the number of its load."""
        if not exists(self.spark, self.path(LOADS)):
            return self.spark.createDataFrame([], LOAD_SCHEMA)
        return self.spark.read.schema(LOAD_SCHEMA).parquet(self.path(LOADS))

    def last_load(self) -> int:
        """The number of the latest recorded load; 0 before the first."""
        return self.loaded_files().agg(F.max("load")).first()[0] or 0

    def write(self, table: str, rows: DataFrame, load: int) -> DataFrame:
        """Write ``rows`` as load ``load`` of a table, replacing what a lost run left there; returns them read back."""
        path = self.path(table, f"load={load}")
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def record(self, files: DataFrame, load: int) -> None:
        """Make a load part of the tables, with the files it came from."""
        self.write(LOADS, files.select("source_file_name", "modified_at"), load)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """The rows of a table that recorded loads have written."""
        if not exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        loads = StructType([*schema.fields, StructField("load", LongType())])
        rows = self.spark.read.schema(loads).parquet(self.path(table))
        return rows.where(F.col("load") <= self.last_load()).drop("load")


class KeyedTable:
    """A table with one row per key, in hash buckets.

    Merging reads and rewrites only the buckets that new rows fall into. Of rows that
    share a key, the one with the greatest ``rank`` stays, so merging the same rows
    again, in whatever order, changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], rank: str, buckets: int = 32):
        self.spark, self.path, self.keys, self.rank, self.buckets = spark, path, keys, rank, buckets

    def _stored(self, schema: StructType) -> DataFrame:
        schema = StructType([*[f for f in schema.fields if f.name != "bucket"], StructField("bucket", LongType())])
        return self.spark.read.schema(schema).parquet(self.path)

    def merge(self, rows: DataFrame) -> None:
        """Add ``rows``; they are read twice, so they should come from a written table."""
        key = ", ".join(self.keys)
        rows = rows.withColumn("bucket", F.expr(f"pmod(xxhash64({key}), {self.buckets}L)"))
        columns = rows.columns
        if exists(self.spark, self.path):
            touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
            rows = rows.unionByName(self._stored(rows.schema).where(F.col("bucket").isin(touched)))
        others = ", ".join(c for c in columns if c not in (*self.keys, "bucket"))
        best = rows.groupBy("bucket", *self.keys).agg(F.expr(f"max(struct({self.rank} as rank, {others})) as best"))
        merged = best.selectExpr(*[c if c in (*self.keys, "bucket") else f"best.{c}" for c in columns])
        # Large buckets are written by several tasks.
        writer = merged.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket").parquet(self.path)

    def read(self, schema: StructType) -> DataFrame:
        """All rows, with the columns of ``schema``."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self._stored(schema).select(*schema.fieldNames())
