"""Writers: materialised tables, exports and idempotent per-run partitions."""

from __future__ import annotations

import os
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def materialize(df: DataFrame, path: str, observe_rows: bool = True) -> tuple[DataFrame, int | None]:
    """Replace the table at ``path`` with ``df``; return the table read back and its row count.

    The count is observed while writing, so it costs no second scan; readers
    downstream scan the written files, which also cuts the lineage.
    """
    spark = df.sparkSession
    rows = None
    if observe_rows:
        obs = Observation("materialize")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        rows = int(obs.get["rows"])
    else:
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path), rows


def export_table(df: DataFrame, path: str) -> DataFrame:
    """Full-overwrite export to Parquet with microsecond timestamps; returns the read-back."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_partitioned(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Full-overwrite export with one folder per combination of values; returns the read-back.

    The folders are named by text columns ``<column>_part`` (``is:`` and the
    value, or ``null``), so that null, empty and padded values stay apart, and
    readers that filter on them open only those files. The columns themselves
    stay in the files with their types.
    """
    parts = [f"{c}_part" for c in columns]
    named = df.withColumns(
        {p: F.coalesce(F.concat(F.lit("is:"), F.col(c).cast("string")), F.lit("null")) for p, c in zip(parts, columns, strict=True)}
    )
    writer = named.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.option("compression", "zstd").partitionBy(*parts).parquet(path)
    text = ", ".join(f"{p} string" for p in parts)
    schema = StructType([*df.schema.fields, *StructType.fromDDL(text).fields])
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)


def write_run_rows(df: DataFrame, table: str, run_id: str, part: str = "all") -> DataFrame:
    """Write ``df`` as what step ``part`` of run ``run_id`` adds to the table at ``table``; returns those rows.

    The rows have a folder of their own. Repeating the step replaces that folder even
    when nothing is left to write, so a retry leaves no rows of the first try, and the
    rows of other steps and runs stay.
    """
    path = os.path.join(table, f"run_partition={quote(run_id, safe='')}", f"part={part}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_run_rows(spark: SparkSession, table: str, schema: StructType, run_id: str | None = None) -> DataFrame:
    """The rows of all runs of a table written by :func:`write_run_rows`, or of one run."""
    stored = StructType([*schema.fields, StructField("run_partition", StringType()), StructField("part", StringType())])
    rows = spark.read.schema(stored).parquet(table)
    return (rows if run_id is None else rows.where(F.col("run_partition") == run_id)).select(*schema.fieldNames())
