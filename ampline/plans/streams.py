"""Streaming jobs over a folder of input tables.

Each job streams one input table (all of its files), runs until it has
caught up, and returns the table it maintains. Checkpoints and outputs live
in a fresh folder under the session's checkpoint root; call the
``ampline.streaming`` functions directly to keep them across runs.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.operators import audit, quality, quarantine, stations
from ampline.plans import jobs
from ampline.plans.lakehouse import lakehouse
from ampline.session import fresh_folder
from ampline.sources.sinks import write_run_rows
from ampline.sources.tables import SCHEMAS, table_path
from ampline.streaming import changes, ingest, versions
from ampline.streaming import vehicles as vstream


def _source(spark: SparkSession, root: str, name: str) -> tuple[str, dict]:
    """Folder and reader options that stream exactly the files of table ``name``."""
    path = table_path(root, name)
    fs_jvm = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_jvm.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(fs_jvm).isDirectory():
        return path, {}
    return os.path.dirname(path), {"pathGlobFilter": os.path.basename(path)}


def _stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    folder, opts = _source(spark, root, name)
    reader = spark.readStream.schema(SCHEMAS[name]).options(**opts)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _ingest(spark: SparkSession, root: str, work: str) -> tuple[str, str]:
    staging, raw_out = os.path.join(work, "staging"), os.path.join(work, "raw_new")
    landed = _stream(spark, root, "ev_landing_docs")
    ingest.ingest_stream(spark, landed, staging, os.path.join(work, "_chk_ingest"))
    ingest.flatten_stream(spark, staging, raw_out, os.path.join(work, "_chk_flatten"))
    return staging, raw_out


def ingest_landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed files into staging once per file name; returns the staging table."""
    work = fresh_folder(spark, "ingest")
    staging = os.path.join(work, "staging")
    ingest.ingest_stream(spark, _stream(spark, root, "ev_landing_docs"), staging, os.path.join(work, "_chk_ingest"))
    return ingest.read_staging(spark, staging)


def flatten_staged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stage landed files and flatten the staged documents into raw records; returns the new raw rows."""
    _, raw_out = _ingest(spark, root, fresh_folder(spark, "flatten"))
    return ingest.read_flattened(spark, raw_out)


def ingest_and_flatten_stream(spark: SparkSession, root: str) -> DataFrame:
    """Both Bronze streams end to end; returns the raw table with the newly flattened rows."""
    _, raw_out = _ingest(spark, root, fresh_folder(spark, "bronze-stream"))
    base = lakehouse(spark, root).table("ev_raw_records")
    return base.unionByName(ingest.read_flattened(spark, raw_out))


def stream_station_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed batch by batch into a versioned current state; returns the final state."""
    work = fresh_folder(spark, "station-stream")
    state = os.path.join(work, "state")
    changes.apply_changes_stream(spark, _stream(spark, root, "station_changes", 1), state, os.path.join(work, "_chk"))
    return changes.current_state(spark, state).select(*stations.STATE_COLUMNS)


def refresh_stations_on_change(spark: SparkSession, root: str) -> DataFrame:
    """The station merge stream with Silver stations rebuilt after each merged batch; returns Silver."""
    work = fresh_folder(spark, "station-refresh")
    state, silver = os.path.join(work, "state"), os.path.join(work, "silver")
    changes.apply_changes_stream(
        spark, _stream(spark, root, "station_changes", 1), state, os.path.join(work, "_chk"), silver=silver
    )
    return changes.current_silver(spark, silver).select(*stations.SILVER_COLUMNS)


def incremental_clean_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Keep Silver vehicles current from a stream of raw records; returns the Silver table."""
    work = fresh_folder(spark, "silver-stream")
    silver = os.path.join(work, "silver")
    vstream.incremental_clean_vehicles(spark, _stream(spark, root, "ev_raw_records"), silver, os.path.join(work, "_chk"))
    return vstream.read_silver(spark, silver)


def stream_region_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running raw-record counts per normalised state, county and city from a stream."""
    work = fresh_folder(spark, "region-stream")
    table = os.path.join(work, "counts")
    vstream.stream_region_counts(spark, _stream(spark, root, "ev_raw_records"), table, os.path.join(work, "_chk"))
    return versions.read_latest(spark, table).select(*vstream.REGION, "records", "last_loaded_at")


def streaming_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Run the Bronze vehicle checks on each micro-batch of raw records; returns the logged results."""
    work = fresh_folder(spark, "quality-gate")
    raw = lakehouse(spark, root).table("ev_raw_records")
    now = raw.agg(F.max("loaded_at")).first()[0]
    vstream.quality_gate_stream(spark, _stream(spark, root, "ev_raw_records"), work, os.path.join(work, "_chk"), now)
    logged = spark.read.parquet(os.path.join(work, "dq_results"))
    return logged.withColumnRenamed("run_partition", "gate_run").drop("part")


def hourly_bronze_cycle(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Flatten new staged documents, merge station changes, then run the Bronze
    gate; a step with no new input is skipped.

    Tables and stream positions last from cycle to cycle, in this session or a later
    one. The gate logs its results and quarantines failing rows under the cycle's run id.

    Returns the cycle's run log: one row per step with its status (RAN or
    SKIPPED), rows affected, start and end times, whole-second duration and
    the user that ran it.
    """
    lh = lakehouse(spark, root)
    work = lh.lasting("hourly")
    staging, raw_out = os.path.join(work, "staging"), os.path.join(work, "raw_new")
    run_id = run_id or f"hourly-{datetime.datetime.now():%Y%m%dT%H%M%S%f}"
    steps = []

    def step(name: str, run) -> int:
        started = datetime.datetime.now()
        rows = run()
        steps.append((name, "SKIPPED" if rows is None else "RAN", rows or 0, started, datetime.datetime.now()))
        return rows or 0

    def flatten() -> int | None:
        ingest.ingest_stream(spark, _stream(spark, root, "ev_landing_docs"), staging, os.path.join(work, "_chk_ingest"))
        n = versions.input_rows(ingest.flatten_stream(spark, staging, raw_out, os.path.join(work, "_chk_flatten")))
        return n or None

    state = os.path.join(work, "state")

    def merge() -> int | None:
        n = versions.input_rows(
            changes.apply_changes_stream(
                spark, _stream(spark, root, "station_changes", 1), state, os.path.join(work, "_chk_merge")
            )
        )
        return n or None

    flat = step("flatten_staged_documents", flatten)
    merged = step("merge_station_changes", merge)

    def gate() -> int | None:
        if not (flat or merged):
            return None
        raw = lh.table("ev_raw_records").unionByName(ingest.read_flattened(spark, raw_out))
        now = raw.agg(F.max("loaded_at")).first()[0]
        staged = ingest.read_staging(spark, staging)
        v = quality.bronze_vehicle_checks(raw, staged, run_id, now)
        st = changes.current_state(spark, state)
        s = quality.bronze_station_checks(st, stations.latest_snapshot(lh.table("station_snapshots")), run_id, now)
        write_run_rows(quarantine.quarantine_vehicles(raw, run_id, now), lh.lasting(jobs.BRONZE_QUEUE), run_id, "vehicles")
        write_run_rows(quarantine.quarantine_station_power(st, run_id, now), lh.lasting(jobs.BRONZE_QUEUE), run_id, "stations")
        return write_run_rows(v.unionByName(s), lh.lasting(jobs.CHECK_LOG), run_id, "hourly_gate").count()

    step("bronze_quality_gate", gate)
    log = spark.createDataFrame(
        steps, "step string, status string, rows bigint, started_at timestamp_ntz, completed_at timestamp_ntz"
    )
    return log.select(
        "step", "status", "rows", "started_at", "completed_at",
        audit.whole_seconds_between("started_at", "completed_at").alias("duration_seconds"),
        F.current_user().alias("executed_by"),
    )


__all__ = [
    "ingest_landed_documents",
    "flatten_staged_documents",
    "ingest_and_flatten_stream",
    "stream_station_changes",
    "refresh_stations_on_change",
    "incremental_clean_vehicles",
    "stream_region_counts",
    "streaming_quality_gate",
    "hourly_bronze_cycle",
]
