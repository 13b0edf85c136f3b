"""Pieces that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.session import fresh_folder, shuffles_removed

#: The characters that separate words: blank and the controls from tab to carriage return.
BLANK = r"\x20\x09-\x0D"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(frame: DataFrame, label: str, *, by: str | None = None) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Later steps read the files, so a lost executor costs no earlier step, and
    steps that branch from the frame all see the same rows. With `by`, each value
    of that column gets its own folder, for steps that read one value at a time.
    """
    path = fresh_folder(frame.sparkSession, label)
    with shuffles_removed(frame.sparkSession):
        frame.write.parquet(path, partitionBy=by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once per row, however often lambdas inside use it."""
    return F.transform(F.array(value), body)[0]


def drop_repeated_rows(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep one of the rows that repeat in every column; only keys that occur twice are compared."""
    repeated = settle(docs.groupBy(key).count().where("count > 1").select(key), "repeated-keys")
    if repeated.isEmpty():
        return docs
    same = docs[key].eqNullSafe(repeated[key])
    return docs.join(repeated, same, "left_anti").unionByName(
        docs.join(repeated, same, "left_semi").dropDuplicates()
    )


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The rows that have a key, the least one of those that share it; only keys that occur twice are compared."""
    keyed = rows.where(F.col(key).isNotNull())
    repeated = settle(keyed.groupBy(key).count().where("count > 1").select(key), "repeated-keys")
    if repeated.isEmpty():
        return keyed
    others = [c for c in rows.columns if c != key]
    least = keyed.join(repeated, key, "left_semi").groupBy(key).agg(F.min(F.struct(*others)).alias("least"))
    return keyed.join(repeated, key, "left_anti").select(key, *others).union(least.select(key, "least.*"))
