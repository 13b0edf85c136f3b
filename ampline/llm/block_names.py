"""Exact duplicates by naming blocks: equal texts get equal names, different texts never do.

A text without its blanks is cut into blocks of a fixed size. Blocks are sorted
into numbered buckets, and a block's name is its bucket and its rank among the
different blocks of that bucket. Adjacent names are then paired and the pairs
named the same way, until each document has one name.

Buckets are 64-bit, so nearly every bucket holds one block and the rank is 1.
Whether that is so is checked over all blocks by comparing contents; only
crowded buckets are ranked. No name rests on a hash being free of collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampline.llm.common import BLANK, drop_repeated_rows, settle


def squeezed(text: Column) -> Column:
    """The text without blanks; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{BLANK}]+", "")


def _bucket(content: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(content), 64 - bits) if bits < 64 else F.xxhash64(content)


def _ranks(contents: DataFrame, bits: int) -> dict[object, int]:
    """Ranks above 1, by content.

    Of n contents, about n * n / 2**65 share a 64-bit bucket with another: two
    rows among ten billion blocks. That bounds what reaches the driver.
    """
    rows = contents.select("content", _bucket(F.col("content"), bits).alias("bucket"))
    crowded = settle(
        rows.groupBy("bucket")
        .agg(F.min("content").alias("low"), F.max("content").alias("high"))
        .where("low <> high")
        .select("bucket"),
        "crowded-buckets",
    )
    if crowded.isEmpty():
        return {}
    order = F.dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    ranked = rows.join(crowded, "bucket", "left_semi").distinct().withColumn("rank", order)
    return {
        tuple(r.content) if isinstance(r.content, list) else r.content: r["rank"]
        for r in ranked.where("rank > 1").toLocalIterator()
    }


def _name(content: Column, ranks: dict[object, int], bits: int) -> Column:
    """[bucket, rank] of a block or of a pair of names."""
    rank = F.lit(1)
    if ranks:
        entries = [
            part
            for value, number in ranks.items()
            for part in (
                F.array(*(F.lit(x).cast("bigint") for x in value)) if isinstance(value, tuple) else F.lit(value),
                F.lit(number),
            )
        ]
        rank = F.coalesce(F.try_element_at(F.create_map(*entries), content), rank)
    return F.array(_bucket(content, bits), rank.cast("bigint"))


def _pairs(names: Column) -> Column:
    """Adjacent names joined; a last one without a partner is joined with -1, which is no rank."""
    alone = F.array(F.lit(-1).cast("bigint"), F.lit(-1).cast("bigint"))
    return F.when(F.size(names) <= 1, F.array().cast("array<array<bigint>>")).otherwise(
        F.transform(
            F.filter(names, lambda _, i: i % 2 == 0),
            lambda name, i: F.concat(name, F.coalesce(F.get(names, 2 * i + 1), alone)),
        )
    )


def exact_groups(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", block_chars: int = 16384, bucket_bits: int = 64
) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Returns the key, `keep_id` (the row of the group that stays: the longest
    original text, then the smallest key, null last), `group_size`, `kept` and
    `text_sha256` of the text without blanks. Null texts are empty texts and
    form one group. Rows that repeat a key all get a row, with equal verdicts
    where their texts are equal. An empty table gives an empty result.
    """
    source = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("full"))
    source = source.select("id", F.char_length("full").alias("length"), squeezed(F.col("full")).alias("body"))
    blocks = F.regexp_extract_all("body", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    ranks = _ranks(source.select(F.explode(blocks).alias("content")), bucket_bits)
    named = settle(
        source.select(
            "id",
            "length",
            F.sha2("body", 256).alias("digest"),
            F.transform(blocks, lambda block: _name(block, ranks, bucket_bits)).alias("names"),
        ).withColumn("blocks", F.size("names")),
        "block-names",
    )
    most = named.agg(F.max("blocks")).first()[0] or 0
    while most > 1:
        pairs = _pairs(F.col("names"))
        ranks = _ranks(named.select(F.explode(pairs).alias("content")), bucket_bits)
        following = F.transform(pairs, lambda pair: _name(pair, ranks, bucket_bits))
        named = named.withColumn("names", F.when(F.size("names") > 1, following).otherwise(F.col("names")))
        most = (most + 1) // 2
    named = named.select(
        "id", "length", "digest", "blocks",
        F.coalesce(F.get("names", F.lit(0))[0], F.lit(0)).alias("bucket"),
        F.coalesce(F.get("names", F.lit(0))[1], F.lit(0)).alias("rank"),
    )
    identity = ["blocks", "bucket", "rank"]
    groups = named.groupBy(*identity).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct(-F.col("length"), F.col("id").isNull(), F.col("id"))).alias("best"),
    )
    return named.join(groups, identity).select(
        F.col("id").alias(key),
        F.col("best.id").alias("keep_id"),
        "group_size",
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without those whose text another, kept document has; repeated rows stay once."""
    dropped = exact_groups(docs).where("not kept").select("doc_id")
    return drop_repeated_rows(docs.join(dropped, "doc_id", "left_anti").select(docs.columns))
