"""Versioned tables for ``foreachBatch`` sinks.

A micro-batch writes its whole output as version ``v=<batch id>`` of a table
folder and marks it committed last. Readers take the newest committed
version; a retried micro-batch reads the newest version *below* its own id
and overwrites its own folder, so replaying a batch gives the same table.
Paths go through Hadoop's file system API, so any shared store works.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version ids of ``table``, ascending."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(st.getPath().suffix("/" + MARKER)):
                out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    vs = [v for v in committed_versions(spark, table) if below is None or v < below]
    return vs[-1] if vs else None


def version_path(table: str, version: int, part: str = "data") -> str:
    return os.path.join(table, f"v={version}", part)


def write_version(spark: SparkSession, table: str, version: int, parts: dict[str, DataFrame]) -> None:
    """Write each part of version ``version``, then mark the version committed."""
    fs, _ = _fs(spark, table)
    for part, df in parts.items():
        df.write.mode("overwrite").parquet(version_path(table, version, part))
    _, marker = _fs(spark, os.path.join(table, f"v={version}", MARKER))
    fs.create(marker, True).close()


def read_version(spark: SparkSession, table: str, version: int, part: str = "data") -> DataFrame:
    return spark.read.parquet(version_path(table, version, part))


def read_latest(spark: SparkSession, table: str, part: str = "data") -> DataFrame | None:
    v = latest_version(spark, table)
    return None if v is None else read_version(spark, table, v, part)


def run_until_caught_up(writer) -> list[dict]:
    """Start a stream with an available-now trigger, wait for it and return
    its progress reports."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return list(q.recentProgress)


def input_rows(progress: list) -> int:
    """Rows read by a finished stream, from its progress reports."""
    total = 0
    for p in progress:
        n = p.get("numInputRows", 0) if isinstance(p, dict) else getattr(p, "numInputRows", 0)
        total += int(n or 0)
    return total
