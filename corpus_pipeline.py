"""Documents to training input: filter, deduplicate, mix and encode.

Each stage takes the session, the documents that the stage before it kept and the
folder of input tables. `run` applies them in turn, each on what the last one
wrote, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampline.llm.block_names import drop_exact_copies
from ampline.llm.common import settle, table
from ampline.llm.near_copies import keep_one_of_each_group
from ampline.llm.piece_scan import default_model, encode
from ampline.llm.rule_ledger import keep_passing
from ampline.llm.soft_mixing import apply_mix


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality policy rejects."""
    return keep_passing(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def domain_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until the domains have their target weights."""
    return apply_mix(docs, table(spark, folder, "labels"))


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents as vocabulary pieces."""
    return encode(docs, default_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("domain_mix", domain_mix),
    ("pieces", pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name)
    return docs
