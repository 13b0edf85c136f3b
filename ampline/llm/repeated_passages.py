"""Passages that several documents share, found with a sparse suffix array.

Of all suffixes only those are kept that begin at a minimiser: a position whose
run of words has the smallest hash in a window. Equal passages keep the same
positions. Suffixes that agree in their first words are sorted by what follows
and by what comes before, each is compared with its neighbours, and matches are
extended to the right and to the left as far as a neighbour agrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampline.llm.common import settle
from ampline.llm.word_hashes import runs, signed, words_of

#: Repeated passages of so many words are found.
LEAST_WORDS = 50
#: Words whose hash decides about a position, and positions in a window.
GRAM, WINDOW = 8, 20
#: A passage of LEAST_WORDS has a kept position with so many of its words from there on.
STEM = LEAST_WORDS - WINDOW + 1
_WIDTH = 4 * WINDOW


def anchors(words: np.ndarray) -> np.ndarray:
    """Positions of minimisers that have at least STEM words from there on."""
    grams = runs(words, GRAM)
    if len(words) < LEAST_WORDS:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(grams, WINDOW).argmin(axis=1)
    found = np.unique(least + np.arange(len(least)))
    return found[found <= len(words) - STEM]


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`stem`, `id` and `at` of every kept suffix."""
    for batch in batches:
        ids, stems, places, rows = batch.column(0), [], [], []
        for row, words in words_of(batch.column(1)):
            at = anchors(words)
            stems.append(runs(words, STEM)[at])
            places.append(at)
            rows.append(np.full(len(at), row))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(np.concatenate(stems))), ids.take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(places).astype(np.int32))],
                names=["stem", "id", "at"],
            )


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each shared suffix, the words after its stem and, backwards, those before it."""
    names = ["stem", "side", "context", "id", "at"]
    for batch in batches:
        places, parts, held = batch.column(2), [], 0

        def rows(parts: list) -> pa.RecordBatch:
            count = [len(p[3]) for p in parts]
            text = np.concatenate([p[2] for p in parts])
            context = pa.Array.from_buffers(pa.binary(_WIDTH), len(text), [None, pa.py_buffer(np.ascontiguousarray(text))]).cast(pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array(signed(np.concatenate([p[1] for p in parts]))), pa.array(np.repeat([p[4] for p in parts], count).astype(np.int32)), context,
                 pa.array(np.repeat([p[0] for p in parts], count)), pa.array(np.concatenate([p[3] for p in parts]).astype(np.int32))],
                names=names,
            )

        for row, words in words_of(batch.column(1)):
            at = np.unique(np.array(places[row].as_py(), np.int64))
            stems = runs(words, STEM)[at]
            # Zeros stand for words beyond the ends of the text.
            short = np.concatenate([np.zeros(WINDOW), (words >> np.uint64(32)) | np.uint64(1), np.zeros(WINDOW)]).astype(">u4")
            views = np.lib.stride_tricks.sliding_window_view(short, WINDOW)
            parts.append((batch.column(0)[row].as_py(), stems, views[at + STEM + WINDOW], at, 1))
            parts.append((batch.column(0)[row].as_py(), stems, views[at][:, ::-1], at, -1))
            held += 2 * len(at)
            if held > 50_000:
                yield rows(parts)
                parts, held = [], 0
        if parts:
            yield rows(parts)


def _agreement(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Words that each row but the last has in common with the next, from the first on."""
    same = (words[1:] == words[:-1]) & (words[1:] != 0) & (keys[1:] == keys[:-1]).all(axis=1)[:, None]
    return np.where(same.all(axis=1), WINDOW, same.argmin(axis=1))


def _arrays(table: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = np.stack([table["stem"].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table["stem"].to_numpy(),
                     table["side"].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table["side"].to_numpy()], axis=1)
    words = np.frombuffer(b"".join(table["context"].to_pylist()), ">u4").reshape(-1, WINDOW)
    return keys, words


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend sorted suffixes by the better of their two neighbours.

    The last row of a batch waits for the next one. The first and the last row
    of a partition keep their context, for their neighbours in other partitions.
    """

    def result(batch: pa.RecordBatch, reach: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
        context = pa.array([c if e else None for c, e in zip(batch["context"].to_pylist(), edge, strict=True)], pa.binary())
        return pa.RecordBatch.from_arrays(
            [batch["stem"], batch["side"], context, batch["id"], batch["at"], pa.array(reach.astype(np.int32))], names=["stem", "side", "context", "id", "at", "reach"]
        )

    waiting, before, first = None, 0, True
    for batch in batches:
        if not len(batch):
            continue
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch.select(waiting.schema.names).cast(waiting.schema)]).combine_chunks().to_batches()[0]
        agree = _agreement(*_arrays(batch))
        reach = np.maximum(np.concatenate([[before], agree]), np.concatenate([agree, [0]]))
        edge = np.zeros(len(batch), bool)
        edge[0] = first
        if len(batch) > 1:
            yield result(batch.slice(0, len(batch) - 1), reach[:-1], edge[:-1])
            first, before = False, int(agree[-1])
        waiting = batch.slice(len(batch) - 1)
    if waiting is not None:
        yield result(waiting, np.array([before]), np.array([True]))


def _across_partitions(compared: DataFrame) -> DataFrame:
    """The reach of the rows at partition edges, of which there are two per partition."""
    edges = compared.where("context is not null").orderBy("stem", "side", "context", "id", "at").toArrow()
    agree = _agreement(*_arrays(edges)) if len(edges) else np.zeros(0, np.int64)
    reach = np.maximum(np.concatenate([[0], agree]), np.concatenate([agree, [0]]))[: len(edges)]
    rows = edges.select(["stem", "side", "id", "at"]).append_column("reach", pa.array(reach.astype(np.int32)))
    return compared.sparkSession.createDataFrame(rows).select("stem", "side", "id", "at", F.col("reach").cast("int"))


def repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of LEAST_WORDS words or more that another document has too.

    One row per passage and document: the key, `start_word` and `end_word` (from
    0, end exclusive), `n_words` and `also_in`, the key of another document with
    part of it. Every shared passage of LEAST_WORDS words is covered. Passages
    that overlap are one; a passage may end later than the other document's if the
    document itself repeats it further. Documents without text or key have none.
    Keys must be integers. Rows that repeat a key count as one document.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    stems = rows.mapInArrow(_stems, "stem bigint, id bigint, at int")
    holders = stems.groupBy("stem").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    shared = settle(stems.join(holders, "stem"), "shared-suffixes")
    places = shared.groupBy("id").agg(F.collect_list("at").alias("places"))
    suffixes = rows.join(places, "id").select("id", "text", "places").mapInArrow(
        _contexts, "stem bigint, side int, context binary, id bigint, at int"
    )
    order = ["stem", "side", "context", "id", "at"]
    compared = settle(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _compare, "stem bigint, side int, context binary, id bigint, at int, reach int"
        ),
        "compared-suffixes",
    )
    reached = compared.select("id", "at", "side", "reach").union(_across_partitions(compared).select("id", "at", "side", "reach"))
    extended = reached.select(
        "id",
        F.when(F.col("side") < 0, F.col("at") - F.col("reach")).otherwise(F.col("at")).alias("start"),
        F.when(F.col("side") < 0, F.col("at") + 1).otherwise(F.col("at") + STEM + F.col("reach")).alias("end"),
        F.lit(None).cast("bigint").alias("other"),
    )
    known = shared.select("id", F.col("at").alias("start"), (F.col("at") + STEM).alias("end"), F.when(F.col("low") != F.col("id"), F.col("low")).otherwise(F.col("high")).alias("other"))
    return _merged(extended.union(known)).withColumnRenamed("id", key)


def _merged(spans: DataFrame) -> DataFrame:
    """Join spans of a document that overlap, and keep those that are long enough."""
    order = Window.partitionBy("id").orderBy("start", "end")
    ends = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("new", (F.col("start") >= F.coalesce(ends, F.lit(-1))).cast("int"))
    numbered = begins.withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("id", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other").alias("also_in"))
    length = F.col("end_word") - F.col("start_word")
    return merged.select("id", "start_word", "end_word", length.alias("n_words"), "also_in").where(length >= LEAST_WORDS)
