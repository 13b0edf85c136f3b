"""Streaming jobs over raw vehicle records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.functions import json_array, normalize_city, position, trim_spaces
from ampline.operators import quality, quarantine, vehicles
from ampline.sources.sinks import write_run_rows
from ampline.sources.tables import SCHEMAS
from ampline.streaming import versions


def raw_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["ev_raw_records"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right, cond, "left_anti")


def upsert_version(spark: SparkSession, table: str, epoch_id: int, updates: DataFrame, keys: list[str]) -> None:
    """New version of ``table``: the previous version with ``updates`` replacing
    rows of the same keys (NULL keys match NULL keys)."""
    prior_v = versions.latest_version(spark, table, below=epoch_id)
    merged = updates
    if prior_v is not None:
        prior = versions.read_version(spark, table, prior_v)
        merged = _null_safe_anti(prior, updates.select(*keys), keys).unionByName(updates)
    versions.write_version(spark, table, epoch_id, {"data": merged})


SILVER_KEYS = ["vin_key", "year_key"]


def incremental_clean_vehicles(spark: SparkSession, raw: DataFrame, silver: str, checkpoint: str) -> list:
    """Keep Silver vehicles current as raw records stream in.

    A streaming grouped maximum keeps, per raw (VIN, model year) key, the
    current survivor in the state store; each micro-batch emits only the keys
    whose survivor changed. Those rows are appended as the batch's own
    partition of the update log (rewritten whole on a retry), so a batch
    costs what changed, never a rewrite of Silver. :func:`read_silver` keeps
    the newest row per key; :func:`compact_silver` folds the log into a base.
    A late record with an older load time never wins the maximum.
    """
    best = vehicles.survivors(vehicles.keyed_candidates(raw))

    def append(batch: DataFrame, epoch_id: int) -> None:
        rows = vehicles.clean_vehicle_rows(
            batch, "cand.rec", "cand.source_file_name", "cand.loaded_at", keep=tuple(SILVER_KEYS)
        )
        rows.write.mode("overwrite").parquet(os.path.join(silver, "updates", f"epoch={epoch_id}"))

    writer = best.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return versions.run_until_caught_up(writer)


def _silver_rows(spark: SparkSession, silver: str) -> DataFrame | None:
    """Base rows (epoch -1) plus logged updates newer than the base."""
    base_v = versions.latest_version(spark, os.path.join(silver, "base"))
    parts = []
    if base_v is not None:
        parts.append(versions.read_version(spark, os.path.join(silver, "base"), base_v).withColumn("epoch", F.lit(-1)))
    log = os.path.join(silver, "updates")
    if versions.exists(spark, log):
        updates = spark.read.parquet(log)
        if base_v is not None:
            updates = updates.filter(F.col("epoch") > base_v)
        parts.append(updates)
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows


def _newest_per_key(rows: DataFrame) -> DataFrame:
    cols = [c for c in rows.columns if c not in SILVER_KEYS and c != "epoch"]
    newest = rows.groupBy(*SILVER_KEYS).agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("r"))
    return newest.select(*SILVER_KEYS, "r.*")


def read_silver(spark: SparkSession, silver: str) -> DataFrame | None:
    """The Silver table: the newest logged row of every key."""
    rows = _silver_rows(spark, silver)
    return None if rows is None else _newest_per_key(rows).drop(*SILVER_KEYS)


def compact_silver(spark: SparkSession, silver: str) -> None:
    """Fold the update log into a new base version tagged with the newest epoch."""
    rows = _silver_rows(spark, silver)
    if rows is None:
        return
    top = rows.agg(F.max("epoch")).first()[0]
    versions.write_version(spark, os.path.join(silver, "base"), int(top), {"data": _newest_per_key(rows)})


REGION = ["state", "county", "city"]


def stream_region_counts(spark: SparkSession, raw: DataFrame, table: str, checkpoint: str) -> list:
    """Running count of raw records per normalised state, county and city.

    The running counts live in the stream's state store; each micro-batch
    replaces the changed regions in a new version of the table, which holds
    one row per region (bounded by geography, not by records).
    """
    rec = json_array("raw_data")
    parsed = raw.select(rec.alias("rec"), "loaded_at").filter(vehicles.width(F.col("rec")) > vehicles.VIN_POS)
    keyed = parsed.select(
        F.upper(position(F.col("rec"), 11)).alias("state"),
        F.upper(trim_spaces(position(F.col("rec"), 9))).alias("county"),
        normalize_city(position(F.col("rec"), 10)).alias("city"),
        "loaded_at",
    )
    counts = keyed.groupBy(*REGION).agg(
        F.count(F.lit(1)).alias("records"), F.max("loaded_at").alias("last_loaded_at")
    )

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        upsert_version(spark, table, epoch_id, batch, REGION)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return versions.run_until_caught_up(writer)


def quality_gate_stream(spark: SparkSession, raw: DataFrame, audit: str, checkpoint: str, now=None) -> list:
    """Run the Bronze vehicle row checks on each micro-batch and quarantine failures.

    Each micro-batch is its own check run (``stream-<batch id>``); results
    and dead-letter rows are written as that run's partition, so a retried
    batch rewrites rather than duplicates them.
    """

    def gate(batch: DataFrame, epoch_id: int) -> None:
        run_id = f"stream-{epoch_id}"
        batch = batch.persist()
        try:
            staged_empty = spark.createDataFrame([], "record_count bigint")
            results = quality.bronze_vehicle_checks(batch, staged_empty, run_id, now)
            results = results.filter(F.col("check_name") != "ROW_COUNT_STAGING_VS_BRONZE")
            write_run_rows(results, os.path.join(audit, "dq_results"), run_id)
            write_run_rows(quarantine.quarantine_vehicles(batch, run_id, now), os.path.join(audit, "dlq"), run_id)
        finally:
            batch.unpersist()

    writer = raw.writeStream.foreachBatch(gate).option("checkpointLocation", checkpoint)
    return versions.run_until_caught_up(writer)
