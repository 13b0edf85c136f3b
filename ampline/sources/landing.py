"""Loading a landing folder: JSON files, plain or gzip, each loaded once under its name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ampline.sources import documents
from ampline.sources.home import Home

STAGING = "staged_documents"
STAGING_SCHEMA = StructType([
    StructField("source_file_name", StringType()),
    StructField("doc_index", LongType()),
    StructField("loaded_at", TimestampNTZType()),
    StructField("data_json", StringType()),
    StructField("record_count", LongType()),
    StructField("replaced_chars", LongType()),
])

# UTF-8 sequences of two, three and four bytes, as characters of ISO-8859-1.
TWO = r"[\xC2-\xDF][\x80-\xBF]"
THREE = r"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
FOUR = r"(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
#: A byte that neither starts such a sequence nor lies one, two or three places into one.
STRAY_BYTE = (
    rf"(?s)(?!{TWO}|{THREE}|{FOUR})(?<!(?={TWO}|{THREE}|{FOUR}).)(?<!(?={THREE}|{FOUR})..)(?<!(?={FOUR})...)[\x80-\xFF]"
)
#: U+FFFD in UTF-8, as characters of ISO-8859-1.
REPLACEMENT = "\xef\xbf\xbd"
#: U+FFFD in JSON text, as itself or escaped; a backslash that is itself escaped starts no escape.
REPLACED = r"\x{FFFD}|(?<!\\)(?:\\\\)*\\u[fF]{3}[dD]"


def decode(text: Column) -> Column:
    """File content as valid text: every byte that is not part of valid UTF-8 becomes one U+FFFD."""
    latin = F.decode(text.cast("binary"), "ISO-8859-1")
    mended = F.encode(F.regexp_replace(latin, STRAY_BYTE, REPLACEMENT), "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(mended)


def _name(spark: SparkSession, folder: str, path: Column) -> Column:
    """A file's path below the landing folder, nothing escaped."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    start = len(fs.getFileStatus(root).getPath().toUri().getRawPath()) + 2
    below = F.substr(F.regexp_replace(path, r"^\w+:(//[^/]*)?", ""), F.lit(start))
    return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))


def _files(spark: SparkSession, folder: str, kind: str, **options: object) -> DataFrame:
    return spark.read.format(kind).options(recursiveFileLookup=True, pathGlobFilter="*.json*", **options).load(folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Name, path and modification time of every JSON file below a folder; no file is opened."""
    return _files(spark, folder, "binaryFile").select(
        _name(spark, folder, F.col("_metadata.file_path")).alias("source_file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def read_documents(spark: SparkSession, folder: str, paths: list[str], now: Column) -> DataFrame:
    """The documents of the files at ``paths``, as staging rows; other files are not opened."""
    files = _files(spark, folder, "text", wholetext=True).where(F.col("_metadata.file_path").isin(paths))
    texts = files.select(
        _name(spark, folder, F.col("_metadata.file_path")).alias("source_file_name"),
        now.alias("loaded_at"),
        decode(F.col("value")).alias("raw_file"),
    )
    replaced = F.coalesce(F.regexp_count("data_json", F.lit(REPLACED)), F.lit(0)).cast("bigint")
    return documents.split_documents(texts).withColumn("replaced_chars", replaced)


def load_new_files(
    home: Home,
    folder: str,
    now: Column,
    *,
    among: Callable[[DataFrame], DataFrame] = lambda files: files,
    follow: Callable[[DataFrame, int], None] = lambda staged, load: None,
) -> int | None:
    """Append the documents of files with new names to the staging table; returns the load's number.

    ``among`` narrows the listed files. ``follow`` gets the staged rows and the load's
    number and may write further tables of the same load; the load counts only after
    it. Without new files nothing is written and the result is None. The driver holds
    the paths of the new files, as Spark does itself to read them.
    """
    listed = among(list_files(home.spark, folder))
    fresh = listed.join(home.loaded_files().select("source_file_name"), "source_file_name", "left_anti")
    files = fresh.collect()
    if not files:
        return None
    load = home.last_load() + 1
    staged = home.write(STAGING, read_documents(home.spark, folder, [f.path for f in files], now), load)
    follow(staged, load)
    home.record(home.spark.createDataFrame(files, fresh.schema), load)
    return load


def staged_documents(home: Home) -> DataFrame:
    """The staging table: one row per document of every loaded file."""
    return home.read(STAGING, STAGING_SCHEMA)
