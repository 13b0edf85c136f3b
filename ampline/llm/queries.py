"""The corpus jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampline.llm import (
    block_names,
    language_profiles,
    piece_scan,
    rule_ledger,
    secret_scan,
    shard_table,
    soft_mixing,
    web_archives,
)
from ampline.llm import repeated_passages as passages
from ampline.llm.common import table
from ampline.llm.near_copies import near_copy_groups
from ampline.llm.vector_copies import vector_copies


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, by exact block names."""
    return block_names.exact_groups(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return rule_ledger.verdicts(table(spark, folder, "documents"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, each distinct text scanned once."""
    return secret_scan.secret_report(table(spark, folder, "documents"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a corpus of set domain weights."""
    return soft_mixing.mixed_rates(table(spark, folder, "documents"), table(spark, folder, "labels"))


def shard_placements(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return shard_table.placements(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_copy_groups(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives written from all pages hold for each page."""
    return web_archives.archived_pages(spark, table(spark, folder, "pages"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    return language_profiles.identify(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, decoded again as a check."""
    return piece_scan.encode(table(spark, folder, "documents"), piece_scan.default_model())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that several documents share."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that point in nearly the same direction."""
    return vector_copies(table(spark, folder, "embeddings"))
