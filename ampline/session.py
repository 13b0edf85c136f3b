"""Where jobs keep their intermediate and output tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder, so
an executor lost mid-job leaves nothing that other nodes cannot read.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LOG = logging.getLogger(__name__)

#: Bytes of a compressed input table for each partition that its rows are shuffled into.
SHUFFLED_BYTES = 16 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    LOG.warning("spark.checkpoint.dir is not set; writing job tables under the warehouse folder")
    return os.path.join(warehouse, "_ampline_work")


def lasting_folder(spark: SparkSession, source: str, label: str) -> str:
    """The folder that every session uses for ``label`` tables derived from the input tables at ``source``."""
    name = hashlib.sha256(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), f"ampline-{name}", label)


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let each query that runs inside remove its shuffle files when it ends.

    Otherwise they stay on the executors' disks until the driver happens to collect
    its garbage, and a job of many steps holds those of all steps at once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def shuffles_for(spark: SparkSession, size: int) -> Iterator[None]:
    """Let shuffles inside start with enough partitions for an input table of ``size`` bytes.

    With a fixed number, the memory that a task sorts its partition in grows with the
    table. Partitions that turn out small are joined again by adaptive execution.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    usual = int(before or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(name, str(max(usual, -(-size // SHUFFLED_BYTES))))
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)
