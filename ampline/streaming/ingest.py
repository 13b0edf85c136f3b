"""Bronze vehicle ingestion as two checkpointed streams.

Landed files -> staging (one row per document, each file name once) ->
raw records (one row per record). Each stage has its own checkpoint, so
either can stop and resume without loss or repeats.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ampline.sources import documents
from ampline.sources.tables import SCHEMAS
from ampline.streaming.versions import exists, run_until_caught_up

STAGING_SCHEMA = StructType([
    StructField("source_file_name", StringType()),
    StructField("doc_index", LongType()),
    StructField("loaded_at", TimestampNTZType()),
    StructField("data_json", StringType()),
    StructField("record_count", LongType()),
    StructField("epoch", LongType()),
])


def landing_stream_from_table(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed files kept as rows (source_file_name, loaded_at, raw_file) of a Parquet table."""
    reader = spark.readStream.schema(SCHEMAS["ev_landing_docs"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def landing_stream_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON files (plain or gzip, nested folders) as a stream of whole files."""
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json*")
        .load(path)
    )
    return files.select(
        F.col("_metadata.file_path").alias("source_file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.col("value").alias("raw_file"),
    )


def read_staging(spark: SparkSession, staging: str) -> DataFrame:
    """The staging table (all committed documents)."""
    if not exists(spark, staging):
        return spark.createDataFrame([], STAGING_SCHEMA).drop("epoch")
    return spark.read.schema(STAGING_SCHEMA).parquet(staging).drop("epoch")


def ingest_stream(spark: SparkSession, landed: DataFrame, staging: str, checkpoint: str) -> list:
    """Stage each newly landed file once; returns the stream's progress.

    Per micro-batch: the first delivery of each name in the batch, minus
    names staged by earlier batches, split into documents and written as the
    batch's own partition. A retried batch whose partition is complete
    writes nothing, so a file name is never staged twice.
    """

    def stage(batch: DataFrame, epoch_id: int) -> None:
        target = os.path.join(staging, f"epoch={epoch_id}")
        if exists(spark, os.path.join(target, "_SUCCESS")):
            return
        firsts = documents.first_deliveries(batch)
        if exists(spark, staging):
            seen = (
                spark.read.schema(STAGING_SCHEMA).parquet(staging)
                .filter(F.col("epoch") < epoch_id)
                .select("source_file_name").distinct()
            )
            firsts = firsts.join(seen, "source_file_name", "left_anti")
        documents.split_documents(firsts).write.mode("overwrite").parquet(target)

    writer = landed.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint)
    return run_until_caught_up(writer)


def flatten_stream(spark: SparkSession, staging: str, raw_out: str, checkpoint: str) -> list:
    """Flatten newly staged documents into raw records (exactly-once file sink)."""
    staged = spark.readStream.schema(STAGING_SCHEMA).parquet(staging)
    flat = documents.flatten_records(staged)
    writer = (
        flat.writeStream.format("parquet")
        .option("path", raw_out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run_until_caught_up(writer)


def read_flattened(spark: SparkSession, raw_out: str) -> DataFrame:
    """Raw records appended by :func:`flatten_stream`."""
    schema = SCHEMAS["ev_raw_records"]
    if not exists(spark, raw_out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(raw_out)
