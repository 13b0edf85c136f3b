"""Near duplicates among vectors, by passes over sorted projections.

Every pass hashes the vectors by the signs of their projections on random
directions, sorts them by the concatenated signs and compares each vector with its
neighbours in that order. Vectors at a small angle share most signs, so each pass
brings most near duplicates together, and other passes find the rest. The pairs
verified in all passes make up the groups.

The number of passes follows from the number of vectors, so that a pair at exactly
the threshold is found equally often at every size. Windows slide over a partition's
rows and reach into the next partition; no step holds more than a few windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampline.llm.common import one_per_key, settle
from ampline.llm.components import components

SIGNS = 62
#: Rows that one matrix product compares.
CHUNK = 1024


def is_usable(vector: str) -> str:
    """SQL condition: the vector has components, all of them finite, and not all of them zero."""
    finite = f"forall({vector}, x -> x is not null and abs(double(x)) < double('infinity'))"
    return f"({vector} is not null and {finite} and exists({vector}, x -> x <> 0))"


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of one length as a matrix in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of each vector length in a batch."""
    sizes = batch["size"].to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, _units(matrix(batch["vector"].take(pa.array(at))))


def _signed(batches: Iterator[pa.RecordBatch], passes: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Add `codes`: for each pass, the signs of the projections as one number."""
    directions: dict[int, np.ndarray] = {}
    weights = np.int64(1) << np.arange(SIGNS - 1, -1, -1, dtype=np.int64)
    for batch in batches:
        codes = np.zeros((batch.num_rows, passes), np.int64)
        for at, units in _by_size(batch):
            size = units.shape[1]
            if size not in directions:
                directions[size] = np.random.default_rng([seed, size]).standard_normal((size, passes * SIGNS))
            signs = (units @ directions[size] > 0).reshape(len(at), passes, SIGNS)
            codes[at] = signs @ weights
        found = pa.FixedSizeListArray.from_arrays(codes.ravel(), passes).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "codes"])


def _linked(ids: np.ndarray, groups: np.ndarray, units: np.ndarray, window: int, least: float) -> np.ndarray:
    """For each of a few sorted rows, the smallest row number that links within the window lead to."""
    count = len(ids)
    places = np.arange(count)
    links = (units @ units.T >= least) & (groups[:, None] == groups) & (abs(places[:, None] - places) <= window)
    np.fill_diagonal(links, True)
    root = places
    while True:
        lower = np.where(links, root, count).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


LINKS = "a bigint, b bigint, edge int, place int, id bigint, section bigint, size int, vector array<double>"
_SCHEMA = pa.schema(
    [("a", pa.int64()), ("b", pa.int64()), ("edge", pa.int32()), ("place", pa.int32()), ("id", pa.int64()),
     ("section", pa.int64()), ("size", pa.int32()), ("vector", pa.list_(pa.float64()))]
)


def _links(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(root != np.arange(len(root)))
    nothing = [pa.nulls(len(at), field.type) for field in _SCHEMA][2:]
    return pa.RecordBatch.from_arrays([pa.array(ids[root[at]]), pa.array(ids[at]), *nothing], schema=_SCHEMA)


def _border(rows: list[tuple], edge: int, first: int) -> pa.RecordBatch:
    """Rows next to the border between partitions `edge` and `edge` + 1, in order from `first`."""
    ids, sections, units = zip(*rows)
    nothing = pa.nulls(len(rows), pa.int64())
    return pa.RecordBatch.from_arrays(
        [nothing, nothing, pa.array([edge] * len(rows), pa.int32()),
         pa.array(range(first, first + len(rows)), pa.int32()), pa.array(ids, pa.int64()),
         pa.array(sections, pa.int64()), pa.array(map(len, units), pa.int32()),
         pa.array(units, pa.list_(pa.float64()))],
        schema=_SCHEMA,
    )


def _windows(batches: Iterator[pa.RecordBatch], window: int, least: float) -> Iterator[pa.RecordBatch]:
    """Links of sorted rows with their neighbours, and the rows at both ends of the partition."""
    part = TaskContext.get().partitionId()
    head: list[tuple] = []
    tail: list[tuple] = []
    for batch in batches:
        ids, sections = batch["id"].to_numpy(), batch["section"].to_numpy()
        for at, units in _by_size(batch):
            for low in range(0, len(at), CHUNK):
                rows = at[low : low + CHUNK]
                fresh = list(zip(ids[rows], sections[rows], units[low : low + CHUNK]))
                head += fresh[: max(0, window - len(head))]
                near = [r for r in tail if len(r[2]) == units.shape[1]] + fresh
                yield _compared(near, window, least)
                tail = (tail + fresh)[-window:]
    if head:
        yield _border(head, part - 1, window)
        yield _border(tail, part, 0)


def _compared(rows: list[tuple], window: int, least: float) -> pa.RecordBatch:
    ids, sections = (np.array([r[k] for r in rows], np.int64) for k in (0, 1))
    return _links(ids, _linked(ids, sections, np.stack([r[2] for r in rows]), window, least))


def _across(border: pa.Table, window: int, least: float) -> pa.Table:
    """Links between the last rows of one partition and the first of the next."""
    border = border.sort_by("place")
    found = []
    for size in border["size"].unique().to_pylist():
        rows = border.filter(pc.equal(border["size"], size)).combine_chunks()
        vectors = matrix(rows["vector"].combine_chunks())
        found.append(
            _compared(list(zip(rows["id"].to_pylist(), rows["section"].to_pylist(), vectors)), window, least)
        )
    return pa.Table.from_batches(found, _SCHEMA).select(["a", "b"])


def passes_for(rows: int, cosine: float, window: int, recall: float) -> int:
    """Passes after which a pair at the threshold has met with probability `recall`.

    Two vectors surely meet when they agree in so many leading signs that no more
    rows than a window share them.
    """
    signs = max(0.0, math.log2(max(rows, 1) / window))
    meets = (1 - math.acos(cosine) / math.pi) ** signs
    return 2 if meets >= 1 else max(2, math.ceil(math.log(1 - recall) / math.log(1 - meets)))


def links_within(
    vectors: DataFrame, *, cosine: float, window: int = 256, recall: float = 0.9999, seed: int = 1
) -> DataFrame:
    """Links `a`, `b` that connect the near duplicates among `vectors` (`id`, `section`, `size`, `vector`).

    Only vectors of one section, a number, are compared. Within a window each vector is linked
    with the first one that verified pairs connect it to, so copies in their
    thousands give one link each and not one for every two.
    """
    most = vectors.groupBy("section").count().agg(F.max("count")).first()[0] or 0
    passes = passes_for(most, cosine, window, recall)
    schema = "id bigint, section bigint, size int, vector array<double>, codes array<bigint>"
    coded = settle(vectors.mapInArrow(partial(_signed, passes=passes, seed=seed), schema), "vector-codes")
    found = []
    for number in range(passes):
        order = ["section", "size", "code", "id"]
        ordered = coded.select("id", "section", "size", "vector", F.col("codes")[number].alias("code"))
        ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
        compared = settle(ordered.mapInArrow(partial(_windows, window=window, least=cosine), LINKS), "vector-links")
        borders = compared.where("edge is not null").groupBy("edge")
        found += [
            compared.where("a is not null").select("a", "b"),
            borders.applyInArrow(lambda border: _across(border, window, cosine), "a bigint, b bigint"),
        ]
    return settle(reduce(DataFrame.union, found).distinct(), "vector-links")


def _compared_blocks(queries: pa.Table, members: pa.Table, least: float) -> pa.Table:
    """How many members each query is linked with, and how many queries each central member; queries are not central."""
    if not len(queries) or not len(members):
        return pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    ids, others = queries["id"].to_numpy(), members["id"].to_numpy()
    left, right = (_units(matrix(t["vector"].combine_chunks())) for t in (queries, members))
    links = (left @ right.T >= least) & (ids[:, None] != others)
    central = members["central"].to_numpy(zero_copy_only=False).astype(bool)
    return pa.table(
        {"id": np.concatenate([ids, others[central]]),
         "n": np.concatenate([links.sum(axis=1), links.sum(axis=0)[central]]).astype(np.int64)}
    )


def count_links(members: DataFrame, cosine: float, *, block: int = 2048) -> DataFrame:
    """`id` and `n_links`: how many vectors of its component each vector is linked with.

    `members` has `id`, `component` and `vector`. Any two vectors within half the
    threshold's angle of their component's centre are linked, so these central ones
    are only counted. The others are compared with their whole component, in blocks.
    """
    centre = (
        members.select("component", F.posexplode("vector").alias("place", "x"))
        .groupBy("component", "place")
        .agg(F.avg("x").alias("x"))
        .groupBy("component")
        .agg(F.expr("transform(array_sort(collect_list(struct(place, x))), p -> p.x)").alias("centre"))
    )
    dot = "aggregate(zip_with({}, {}, (x, y) -> x * y), 0D, (s, x) -> s + x)"
    half = math.cos(math.acos(cosine) / 2) + 1e-9
    placed = settle(
        members.join(settle(centre, "centres"), "component").selectExpr(
            "id", "component", "vector",
            f"coalesce({dot.format('vector', 'centre')} >= {half} * sqrt({dot.format('vector', 'vector')})"
            f" * sqrt({dot.format('centre', 'centre')}), false) as central",
        ),
        "placed-vectors",
    )
    sizes = settle(
        placed.groupBy("component").agg(F.count(F.lit(1)).alias("all"), F.count_if("central").alias("inner")),
        "component-sizes",
    )
    inner = placed.where("central").join(sizes, "component").selectExpr("id", "inner - 1 as n")
    loose = sizes.where("inner < all").selectExpr(
        "component", f"int(ceil(all / {block})) as ways", f"int(ceil((all - inner) / {block})) as query_ways"
    )
    spread = "explode(sequence(0, {} - 1)) as {}"
    own = "int(pmod(xxhash64(id), {})) as {}"
    rows = placed.join(loose, "component")
    queries = settle(
        rows.where("not central").selectExpr(
            "component", own.format("query_ways", "q"), spread.format("ways", "m"), "id", "vector"
        ),
        "outer-vectors",
    )
    others = rows.selectExpr(
        "component", spread.format("query_ways", "q"), own.format("ways", "m"), "id", "vector", "central"
    )
    keys = ["component", "q", "m"]
    outer = queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(
        lambda few, many: _compared_blocks(few, many, cosine), "id bigint, n bigint"
    )
    return inner.union(outer).groupBy("id").agg(F.sum("n").alias("n_links"))


def vector_copies(
    vectors: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cosine: float = 0.93,
    window: int = 256,
    recall: float = 0.9999,
) -> DataFrame:
    """One row per vector with its group of near duplicates.

    Returns the key, `n_links` (other vectors at a cosine of at least `cosine`),
    `component_id` (the smallest key that links lead to) and `kept`, true for that
    one vector of each group. Only vectors with equal labels and lengths link.
    Vectors that are null, zero or hold a null or non-finite component, and those
    without a label, link with nothing and stay. Rows without a key are left out;
    rows that share a key count as the least of them. An empty table gives an empty result.
    """
    rows = one_per_key(
        vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).alias("label"),
                       F.col(vector).cast("array<double>").alias("vector")), "id"
    )
    # The hash gives different whole numbers different sections.
    usable = rows.where(f"label is not null and {is_usable('vector')}").selectExpr(
        "id", "xxhash64(label) as section", "size(vector) as size", "vector"
    )
    grouped = components(links_within(usable, cosine=cosine, window=window, recall=recall))
    grouped = settle(grouped.selectExpr("node as id", "component"), "vector-groups")
    counts = count_links(usable.join(grouped, "id").select("id", "component", "vector"), cosine)
    return rows.select("id").join(grouped.join(counts, "id"), "id", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )
