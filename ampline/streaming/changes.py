"""Station change feed applied batch by batch to a versioned current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampline.operators import stations
from ampline.sources.tables import SCHEMAS
from ampline.streaming import versions


def change_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Change files as a stream, oldest delivery first."""
    reader = spark.readStream.schema(SCHEMAS["station_changes"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def apply_changes_stream(
    spark: SparkSession,
    changes: DataFrame,
    state: str,
    checkpoint: str,
    silver: str | None = None,
) -> list:
    """Merge each micro-batch of changes into the current state.

    Each micro-batch writes one version of the folded feed: per key the first
    insert, the last update and the last delete. The result does not depend on
    how the feed is split over files, on their order or on repeated deliveries.
    With ``silver`` set, Silver stations are rebuilt after every merged batch.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        prior_v = versions.latest_version(spark, state, below=epoch_id)
        prior = None if prior_v is None else versions.read_version(spark, state, prior_v, "fold")
        versions.write_version(spark, state, epoch_id, {"fold": stations.fold_changes(batch, prior)})
        if silver is not None:
            merged = stations.state_of(versions.read_version(spark, state, epoch_id, "fold"))
            versions.write_version(spark, silver, epoch_id, {"data": stations.clean_stations(merged)})

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return versions.run_until_caught_up(writer)


def current_state(spark: SparkSession, state: str) -> DataFrame | None:
    fold = versions.read_latest(spark, state, "fold")
    return None if fold is None else stations.state_of(fold)


def current_silver(spark: SparkSession, silver: str) -> DataFrame | None:
    return versions.read_latest(spark, silver, "data")


__all__ = ["change_stream", "apply_changes_stream", "current_state", "current_silver"]
