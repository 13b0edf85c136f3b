"""Loading landing folders into lasting tables, at once or one month of files at a time."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.operators.vehicles import SILVER_KEYS, SILVER_RANK, silver_candidates
from ampline.sources import documents, landing
from ampline.sources.home import Home, KeyedTable
from ampline.sources.tables import SCHEMAS

RAW = "raw_ev_population"
SILVER = "clean_ev_population"
RUNS = "month date, files bigint, documents bigint, records bigint, raw_rows bigint, silver_rows bigint"


def _time(now: object | None) -> Column:
    return F.current_timestamp().cast("timestamp_ntz") if now is None else F.lit(now).cast("timestamp_ntz")


def load_json_files(spark: SparkSession, folder: str, home: str, now: object | None = None) -> DataFrame:
    """Load the JSON files below ``folder`` whose names are new into the staging table below ``home``; returns that table.

    Files may be gzip-compressed, lie in nested folders and hold one document or a root
    array of documents. Bytes that are not valid UTF-8 become U+FFFD and are counted.
    """
    kept = Home(spark, home)
    landing.load_new_files(kept, folder, _time(now))
    return landing.staged_documents(kept)


def silver_table(home: Home) -> KeyedTable:
    """The lasting Silver vehicle table: one row per raw VIN and raw model year."""
    return KeyedTable(home.spark, home.path(SILVER), SILVER_KEYS, SILVER_RANK)


def silver_vehicles(home: Home) -> DataFrame:
    """The lasting Silver vehicles, in the columns of ``vehicles.clean_vehicles``."""
    schema = silver_candidates(home.spark.createDataFrame([], SCHEMAS["ev_raw_records"])).schema
    return silver_table(home).read(schema).drop(*SILVER_KEYS, "source_file_row")


def load_month(home: Home, folder: str, month: datetime.date, now: object | None = None) -> int | None:
    """Load the month's new files into staging, raw records and Silver; returns the load's number, None if none is new.

    A file belongs to the month in which it was last modified.
    """

    def follow(staged: DataFrame, load: int) -> None:
        raw = home.write(RAW, documents.flatten_records(staged), load)
        silver_table(home).merge(home.write("silver_candidates", silver_candidates(raw), load))

    return landing.load_new_files(
        home,
        folder,
        _time(now),
        among=lambda files: files.where(F.trunc("modified_at", "month") == F.lit(month)),
        follow=follow,
    )


def backfill_by_month(spark: SparkSession, folder: str, home: str, now: object | None = None) -> DataFrame:
    """Load the landing folder ``folder`` month by month into the tables below ``home``.

    Returns one row per run that had new files: the month, the files, documents and
    records that it added, and the rows of the raw and Silver tables after it. Months
    whose files are all loaded add nothing and have no row, so a stopped backfill goes
    on where it was.
    """
    kept = Home(spark, home)
    months = landing.list_files(spark, folder).select(F.trunc("modified_at", "month").alias("month")).distinct()
    runs = []
    for (month,) in sorted(months.collect()):
        load = load_month(kept, folder, month, now)
        if load is None:
            continue
        files = kept.loaded_files().where(F.col("load") == load).count()
        staged = spark.read.parquet(kept.path(landing.STAGING, f"load={load}"))
        added = staged.agg(F.count(F.lit(1)), F.coalesce(F.sum("record_count"), F.lit(0))).first()
        raw_rows = kept.read(RAW, SCHEMAS["ev_raw_records"]).count()
        runs.append((month, files, *added, raw_rows, silver_vehicles(kept).count()))
    return spark.createDataFrame(runs, RUNS)
