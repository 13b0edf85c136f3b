"""Sharding by a lookup table that the shards fill in turn.

Each shard has its own permutation of the slots of a prime-sized table. Shards
take turns claiming the first free slot of their permutation until the table is
full. A row's slot is a hash of its key, so placing it costs one lookup, shards
get equal numbers of slots, and adding or removing a shard moves few rows.
"""

from __future__ import annotations

import hashlib
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table; prime, so that every step size visits every slot.
SLOTS = 65537


def fill(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number of every slot. The order of `shards` breaks no tie: turns go by name."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("name at least one shard, each once, and no more than there are slots")

    def preferences(shard: str):
        digest = hashlib.sha256(shard.encode()).digest()
        offset, skip = (int.from_bytes(digest[i : i + 8], "big") for i in (0, 8))
        return ((offset + i * (skip % (slots - 1) + 1)) % slots for i in range(slots))

    table, left = [-1] * slots, slots
    turns = cycle([(shards.index(name), preferences(name)) for name in sorted(shards)])
    while left:
        number, wanted = next(turns)
        table[next(slot for slot in wanted if table[slot] < 0)] = number
        left -= 1
    return table


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """`slot` and `shard`: one row per slot, whatever the size of the data."""
    return spark.createDataFrame([(slot, shards[n]) for slot, n in enumerate(fill(shards, slots))], "slot int, shard string")


def place(rows: DataFrame, shards: list[str], *, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """The rows with `slot` and `shard`; columns of those names are replaced.

    The lookup table has `slots` rows, so it is always small enough to broadcast.
    Equal keys share a shard; null keys share one too. To spread one key's rows,
    pass a key with more columns in it.
    """
    table = F.broadcast(lookup_table(rows.sparkSession, shards, slots))
    return rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")).join(table, "slot")


def shard_names(count: int) -> list[str]:
    """Names of a number of shards."""
    return [f"shard-{n:05d}" for n in range(count)]


def placements(docs: DataFrame, count: int = 256) -> DataFrame:
    """Each document's shard among `count`, and the one it would move to if the last were lost."""
    names = shard_names(count)
    now = place(docs.select("doc_id"), names).withColumnRenamed("shard", "placed")
    after = place(now, names[:-1])
    return after.select("doc_id", "slot", F.col("placed").alias("shard"), F.col("shard").alias("shard_if_last_lost"))


def write_shards(docs: DataFrame, path: str, shards: list[str]) -> None:
    """Write documents to one folder per shard."""
    place(docs, shards).write.partitionBy("shard").parquet(path)
