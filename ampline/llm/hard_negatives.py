"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Scores are inner products of whole-number vectors and must be exact, which single
precision is not. So the vectors are reduced modulo a few small primes, such that
products of the residues stay exact in single precision. The matrices of residues are
multiplied one prime at a time, and the Chinese remainder theorem gives back the
signed scores. How many primes are needed follows from the longest vector.

Anchors and rows are packed into blocks, and each block of anchors meets each block of
rows once for the positives and once for the negatives. A block passes on only the
best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampline.llm.common import one_per_key, settle
from ampline.llm.vector_copies import matrix

#: Single precision is exact for whole numbers below this.
EXACT = 1 << 24
#: Components multiplied at once; longer vectors are multiplied in slices.
SLICE = 1024
#: Squared length from which scores could leave the range of a bigint.
LONGEST = 2.0**60
ANCHORS, ROWS = 512, 4096
#: The blocks of rows are dealt to as many tasks as there are blocks, up to this number.
TASKS = 4096
NONE = np.iinfo(np.int64).min


def primes_for(size: int, bound: int) -> list[int]:
    """The largest primes whose residues multiply exactly, as many as tell apart scores of up to `bound` either way."""
    largest = 2 * int((EXACT / min(max(size, 1), SLICE)) ** 0.5) - 1
    found, product = [], 1
    for number in range(min(largest, 2047), 2, -1):
        if product > 2 * bound:
            break
        if all(number % k for k in range(2, int(number**0.5) + 1)):
            found.append(number)
            product *= number
    return found


def residues(whole: np.ndarray, primes: list[int]) -> np.ndarray:
    """For each prime, the residues nearest to zero."""
    return np.stack([((whole + p // 2) % p - p // 2).astype(np.int16) for p in primes])


def scores(left: np.ndarray, right: np.ndarray, primes: list[int]) -> np.ndarray:
    """Exact inner products of the rows of two residue matrices."""
    total, weight = None, 1
    for a, b, p in zip(left, right, primes):
        product = np.zeros((a.shape[0], b.shape[0]), np.int64)
        for low in range(0, a.shape[1], SLICE):
            part = a[:, low : low + SLICE].astype(np.float32) @ b[:, low : low + SLICE].astype(np.float32).T
            product += part.astype(np.int64)
        if total is None:
            total = (product + p // 2) % p - p // 2
        else:
            digit = (product - total) % p * pow(weight, -1, p)
            total += ((digit + p // 2) % p - p // 2) * np.int64(weight)
        weight *= p
    return total


PACKED = "block string, ids binary, labels binary, residues binary"


def _pack(batches: Iterator[pa.RecordBatch], rows: int, primes: list[int], scale: int) -> Iterator[pa.RecordBatch]:
    """Blocks of up to `rows` vectors of one length in order of their ids, as plain bytes."""
    for batch in batches:
        sizes = pc.list_value_length(batch["vector"])
        alike = [batch.filter(pc.equal(sizes, size)) for size in sizes.unique()]
        for part in (same.slice(low, rows) for same in alike for low in range(0, same.num_rows, rows)):
            part = part.take(pc.sort_indices(part["id"]))
            whole = np.floor(scale * matrix(part["vector"])).astype(np.int64)
            ids = part["id"].to_numpy()
            values = [
                str(ids[0]), ids.tobytes(), part["label"].to_numpy().tobytes(), residues(whole, primes).tobytes()
            ]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["block", "ids", "labels", "residues"])


def _unpack(ids: bytes, labels: bytes, packed: bytes, primes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(labels, np.int64), np.frombuffer(packed, np.int16).reshape(len(primes), len(ids), -1)


def _pairs(batches: Iterator[pa.RecordBatch], primes: list[int]) -> Iterator[tuple]:
    """Each block of anchors with each block of rows whose vectors have the same length, and their scores."""
    for batch in batches:
        for pair in batch.to_pylist():
            ids, labels, left = _unpack(pair["ids"], pair["labels"], pair["residues"], primes)
            others, other_labels, right = _unpack(pair["row_ids"], pair["row_labels"], pair["row_residues"], primes)
            if left.shape[2] == right.shape[2]:
                yield pair, ids, others, labels[:, None] == other_labels, scores(left, right, primes)


def _best(values: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row by row the `count` highest values and where they are, the first of equal ones first; empties `values`."""
    rows = np.arange(len(values))
    for _ in range(count):
        at = values.argmax(axis=1)
        found = np.flatnonzero(values[rows, at] != NONE)
        if not len(found):
            return
        yield found, at[found]
        values[found, at[found]] = NONE


POSITIVES = "block string, anchor_id bigint, positive_id bigint, positive_score bigint"


def _positives(batches: Iterator[pa.RecordBatch], count: int, primes: list[int]) -> Iterator[pa.RecordBatch]:
    for pair, ids, others, same, found in _pairs(batches, primes):
        rest = same & (ids[:, None] != others)
        for anchor, at in _best(np.where(rest, found, NONE), count):
            yield pa.RecordBatch.from_pydict(
                {"block": [pair["block"]] * len(at), "anchor_id": ids[anchor], "positive_id": others[at],
                 "positive_score": found[anchor, at]}
            )


NEGATIVES = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"


def _negatives(
    batches: Iterator[pa.RecordBatch], count: int, percent: int, primes: list[int]
) -> Iterator[pa.RecordBatch]:
    for pair, ids, others, same, found in _pairs(batches, primes):
        wanted = pair["positives"]
        anchor = np.searchsorted(ids, [w["anchor_id"] for w in wanted])
        positive = np.array([w["positive_id"] for w in wanted])
        high = np.array([w["positive_score"] for w in wanted])
        low = np.array([-(-percent * w["positive_score"] // 100) for w in wanted])
        for first in range(0, len(wanted), ANCHORS):
            part = np.arange(first, min(first + ANCHORS, len(wanted)))
            near = found[anchor[part]]
            fits = ~same[anchor[part]] & (near >= low[part, None]) & (near <= high[part, None])
            for row, at in _best(np.where(fits, near, NONE), count):
                yield pa.RecordBatch.from_pydict(
                    {"anchor_id": ids[anchor[part[row]]], "positive_id": positive[part[row]],
                     "positive_score": high[part[row]], "negative_id": others[at], "negative_score": near[row, at]}
                )


def _first(rows: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchors: Callable[[Column], Column],
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """The best negatives for each anchor and positive.

    `anchors` tells from a key whether its row is an anchor. An anchor's positives are
    the other rows of its label with the highest scores; negatives are rows of other
    labels that score from `percent` hundredths of a positive's score up to that score.
    Components count as `floor(scale * x)`, and scores are exact. Equal scores are
    ordered by the key.

    Returns `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`, `positive_score`
    and `negative_score`. Rows without a key or label, and vectors that are null, empty
    or hold a null or non-finite component, take no part, nor do vectors too long for
    scores that fit a bigint. Vectors of different lengths never meet. Rows that share a
    key count as the least of them. An empty table gives an empty result.
    """
    rows = one_per_key(
        vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                       F.col(vector).cast("array<double>").alias("vector")), "id"
    )
    length = f"aggregate(vector, 0D, (s, x) -> s + pow(floor({scale} * x), 2))"
    finite = "size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < 1e15)"
    usable = rows.where(f"label is not null and vector is not null and {finite}").withColumn("length", F.expr(length))
    usable = settle(usable.where(F.col("length") < LONGEST), "whole-vectors")
    widest = usable.agg(F.max(F.size("vector")).alias("size"), F.max("length").alias("length")).first()
    primes = primes_for(widest["size"] or 1, int(widest["length"] or 0))

    def packed(frame: DataFrame, count: int, label: str) -> DataFrame:
        return settle(frame.mapInArrow(partial(_pack, rows=count, primes=primes, scale=scale), PACKED), label)

    chosen = settle(usable.where(anchors(F.col("id"))), "anchors")
    left = packed(chosen.coalesce(max(1, chosen.count() // (8 * ANCHORS))), ANCHORS, "anchor-blocks")
    right = packed(usable, ROWS, "row-blocks").selectExpr(
        "ids as row_ids", "labels as row_labels", "residues as row_residues"
    )
    right = right.repartition(min(max(right.count(), 1), TASKS))
    near = left.crossJoin(right).mapInArrow(partial(_positives, count=positives, primes=primes), POSITIVES)
    wanted = settle(_first(near, ["anchor_id"], "positive_score", "positive_id", positives), "positives")
    by_block = wanted.groupBy("block").agg(
        F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("positives")
    )
    again = left.join(by_block, "block").crossJoin(right)
    far = again.mapInArrow(partial(_negatives, count=negatives, percent=percent, primes=primes), NEGATIVES)
    return _first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score",
        "negative_score",
    )
