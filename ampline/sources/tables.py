"""Explicit schemas of the pipeline's tables.

Every read names its schema, so a file written with an extra or retyped
column fails loudly instead of silently shifting a Gold figure. Timestamps
are microseconds without time zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, L, TS, B = StringType(), LongType(), TimestampNTZType(), BooleanType()
COORD = DecimalType(10, 6)
RATE = DecimalType(5, 2)

# The 13 payload columns of the operational station table, in source order.
STATION_PAYLOAD = [
    ("station_name", S),
    ("city", S),
    ("county", S),
    ("state", S),
    ("zip_code", S),
    ("connector_type", S),
    ("power_level_kw", L),
    ("network", S),
    ("num_ports", L),
    ("status", S),
    ("latitude", COORD),
    ("longitude", COORD),
    ("last_updated", TS),
]
STATION_PAYLOAD_NAMES = [n for n, _ in STATION_PAYLOAD]
STATION_COLUMNS = [("station_id", L)] + STATION_PAYLOAD

SCHEMAS: dict[str, StructType] = {
    # Bronze raw vehicle records: one JSON array text per row plus lineage.
    "ev_raw_records": _schema(
        ("raw_data", S), ("source_file_name", S), ("source_file_row", L), ("loaded_at", TS)
    ),
    # Landed files waiting for staging: one row per delivery of a file.
    "ev_landing_docs": _schema(("source_file_name", S), ("loaded_at", TS), ("raw_file", S)),
    # Full copies of the operational station table.
    "station_snapshots": _schema(("snapshot_at", TS), *STATION_COLUMNS),
    # Change feed of the station table.
    "station_changes": _schema(
        ("change_id", L),
        ("batch_id", L),
        ("captured_at", TS),
        ("cdc_action", S),
        ("is_update", B),
        *STATION_COLUMNS,
    ),
    "dq_results": _schema(
        ("dq_id", S),
        ("run_id", S),
        ("check_name", S),
        ("table_name", S),
        ("layer", S),
        ("check_type", S),
        ("rows_checked", L),
        ("rows_failed", L),
        ("pass_rate", RATE),
        ("status", S),
        ("threshold", RATE),
        ("checked_at", TS),
        ("details", S),
    ),
    "dlq_entries": _schema(
        ("dlq_id", S),
        ("layer", S),
        ("source_table", S),
        ("failed_check", S),
        ("raw_record", S),
        ("failure_reason", S),
        ("quarantined_at", TS),
        ("redriven_at", TS),
        ("redriven_by", S),
        ("status", S),
    ),
    "dlq_decisions": _schema(
        ("dlq_id", S), ("decision", S), ("fixed_record", S), ("decided_at", TS), ("decided_by", S)
    ),
    "run_events": _schema(
        ("event_id", L),
        ("pipeline_name", S),
        ("layer", S),
        ("source_table", S),
        ("target_table", S),
        ("operation", S),
        ("rows_affected", L),
        ("status", S),
        ("error_message", S),
        ("started_at", TS),
        ("completed_at", TS),
        ("executed_by", S),
    ),
}

DQ_RESULT_COLUMNS = [f.name for f in SCHEMAS["dq_results"].fields]
DLQ_COLUMNS = [f.name for f in SCHEMAS["dlq_entries"].fields]


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet dataset each)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a project table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
