"""Near duplicates: all documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Two similar sets share one of their first shingles in any common order, so each
document indexes a prefix of its shingles. Shingles that few documents hold come
first. Frequent ones, which would pair documents that have little else in common,
only count in combinations of two, for which the prefix is longer. Candidates are ruled out by
bitmaps that bound the overlap, and the rest are verified on whole sets.

Documents with equal sets are one node throughout. Within an index entry, nodes
are first compared with the node that has most frequent shingles, as the text that
others were made from has. What that links needs no further pairs.

Nodes that are still apart are compared in full where an entry holds few of them.
The prefixes are a little longer than one common shingle needs, so most texts that
share a phrase with many others meet all similar ones in small entries as well. The
others of a large entry are indexed again, under the shingles in which they differ
from the entry's leader: two texts that are similar to each other but not to the
leader share part of these differences, while texts that were edited independently
meet nowhere. So no link between different components is lost, and the
pairs don't grow with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampline.llm.common import drop_repeated_rows, settle
from ampline.llm.components import components
from ampline.llm.word_hashes import mixed, runs, signed, words_of

SHINGLE = 5
#: The similarity is PART / WHOLE.
PART, WHOLE = 3, 4
#: Counters of shingles by hash; their number doesn't grow with the data.
COUNTERS = 1 << 18
#: 64-bit words of the bitmaps that are compared while pairs are formed; no bitmap is shorter.
FOLDED = 16
#: An entry of frequent shingles is split over so many groups, each with a leader.
SPLITS = 64
#: Entries of up to so many nodes are compared pair by pair, larger ones by differences from their leader.
PAIRED = 32
#: A set is indexed under one rare shingle more than it must be, and under another for each so many that it has.
FURTHER = 32
#: How many bits of two folded bitmaps differ.
DIFFERING = " + ".join(f"bit_count(get(folded, {i}) ^ get(other_folded, {i}))" for i in range(FOLDED))


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted set of a text's shingles; a shorter text is one shingle, an empty one none."""
    return np.unique(runs(words, min(SHINGLE, len(words)))) if len(words) else np.zeros(0, np.uint64)


def _set_key(found: np.ndarray) -> int:
    """64 bits that stand for a whole set."""
    return int(mixed(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) if len(found) else 0


def bitmap(found: np.ndarray) -> bytes:
    """Parities of the set's shingles by hash, two to four bits for each shingle, or more if they are few."""
    bits = max(64 * FOLDED, 1 << int(2 * len(found)).bit_length())
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_link(one: bytes, other: bytes, sizes: int) -> bool:
    """False if the bitmaps prove that the sets differ in too many shingles.

    Each differing bit needs a shingle that only one set has; linked sets have
    at most a seventh of their summed sizes of those. A longer bitmap is folded.
    """
    a, b = (np.frombuffer(x, np.uint64) for x in (one, other))
    while len(a) > len(b):
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum()) * (WHOLE + PART) <= (WHOLE - PART) * sizes


def folded_bitmap(bits: bytes) -> np.ndarray:
    """The bitmap at the length that all sets have in common."""
    return signed(np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, FOLDED)))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bring the bitmaps to equal lengths."""
    for batch in batches:
        folded = [folded_bitmap(x.as_buffer()) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(folded, pa.list_(pa.int64()))], names=["node", "folded"])


def counter_of(found: np.ndarray) -> np.ndarray:
    """The counter of each shingle."""
    return (found >> np.uint64(64 - 18)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, and at the end one row with the partition's shingle counters."""
    counts = np.zeros(COUNTERS, np.int64)
    schema = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("node", pa.int64()), ("bits", pa.binary()), ("counter", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
    nothing = lambda rows: [pa.nulls(rows, pa.list_(pa.int64()))] * 2
    for batch in batches:
        sizes, nodes, bits, held, waiting = [], [], [], [], 0
        for _, words in words_of(batch.column(1), lower=True):
            found = shingles(words)
            sizes.append(len(found))
            nodes.append(_set_key(found))
            bits.append(bitmap(found))
            held.append(counter_of(found))
            waiting += len(found)
            if waiting > 1 << 20:
                counts += np.bincount(np.concatenate(held), minlength=COUNTERS)
                held, waiting = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signed(np.array(nodes, np.uint64))), pa.array(bits, pa.binary()), *nothing(len(sizes))],
            schema=schema,
        )
    used = np.flatnonzero(counts)
    totals = [pa.ListArray.from_arrays(pa.array([0, len(used)], pa.int32()), pa.array(x)) for x in (used, counts[used])]
    yield pa.RecordBatch.from_arrays([*(pa.nulls(1, f.type) for f in list(schema)[:-2]), *totals], schema=schema)


def frequent_from(load: np.ndarray) -> float:
    """The load above which a counter stands out from what unrelated shingles give each of them."""
    usual = float(np.median(load))
    return usual + max(50.0, 8 * usual**0.5)


def classes(size: int) -> list[tuple[int, int]]:
    """Scales of a set and the classes that its frequent shingles fall into.

    Linked sets differ by one scale at most, so each set takes part in two. Of
    one more shared shingle than there are classes, two share a class.
    """
    scale = int(np.floor(np.log(size) / np.log(WHOLE / PART) + 1e-9))
    return [(s, int((WHOLE / PART) ** s / 8)) for s in (scale, scale + 1)]


def further(size: int) -> int:
    """How many rare shingles a set is indexed under beyond those that a similar one must share."""
    return 1 + size // FURTHER


def signatures(found: np.ndarray, load: np.ndarray, limit: float) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """How many shingles are frequent, and what the set is indexed under: single rare shingles, and pairs of frequent ones of a class.

    The last array is 0 for pairs of the set's own scale and 1 for those of the next.

    Shingles are ordered by the load of their counters. Any order is right; this
    one keeps shingles that many documents share out of the prefixes.
    """
    loads = load[counter_of(found)]
    order = np.argsort(loads, kind="stable")
    found, often = found[order], loads[order] > limit
    rare, common = found[~often], found[often]
    spare = len(found) * (WHOLE - PART) // WHOLE
    singles = rare[: spare + 1 + further(len(found))]
    if len(rare) > spare:
        return len(common), singles, np.zeros(0, np.uint64), np.zeros(0, np.int32)
    combined, above = [], []
    for upper, (scale, count) in enumerate(classes(len(found))):
        if not count:
            combined.append(mixed(common[: spare + 1 - len(rare)] + np.uint64(1)))
            above.append(np.zeros(len(combined[-1]), np.int32))
            continue
        prefix = common[: spare + count + 1 - len(rare)]
        place = mixed(prefix) % np.uint64(count)
        order = np.argsort(place, kind="stable")
        prefix, place = prefix[order], place[order]
        for step in range(1, len(prefix)):
            same = place[step:] == place[:-step]
            if not same.any():
                break
            first, second = prefix[:-step][same], prefix[step:][same]
            combined.append(mixed(mixed(first + np.uint64(scale + 2)) + second))
            above.append(np.full(len(first), upper, np.int32))
    if not combined:
        return len(common), singles, np.zeros(0, np.uint64), np.zeros(0, np.int32)
    keys, first = np.unique(np.concatenate(combined), return_index=True)
    return len(common), singles, keys, np.concatenate(above)[first]


def _index(batches: Iterator[pa.RecordBatch], load: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Signature rows of each document; `split` spreads the entries of frequent shingles."""

    def rows(parts: list[tuple[np.ndarray, int, int, int, int, np.ndarray]]) -> pa.RecordBatch:
        lengths = [len(p[0]) for p in parts]
        column = lambda k, kind: np.repeat(np.array([p[k] for p in parts], kind), lengths)
        return pa.RecordBatch.from_arrays(
            [pa.array(signed(np.concatenate([p[0] for p in parts]))), pa.array(column(1, np.int32)), pa.array(signed(column(2, np.uint64))), pa.array(column(3, np.int64)), pa.array(column(4, np.int64)), pa.array(np.concatenate([p[5] for p in parts]))],
            names=["signature", "split", "node", "size", "common", "place"],
        )

    limit = frequent_from(load)
    for batch in batches:
        parts, waiting = [], 0
        for _, words in words_of(batch.column(0), lower=True):
            found = shingles(words)
            if not len(found):
                continue
            node = _set_key(found)
            common, singles, combined, above = signatures(found, load, limit)
            for split, keys, places in ((-1, singles, np.arange(len(singles), dtype=np.int32)), (node % SPLITS, combined, above)):
                if len(keys):
                    parts.append((keys, split, node, len(found), common, places))
                    waiting += len(keys)
            if waiting > 200_000:
                yield rows(parts)
                parts, waiting = [], 0
        if parts:
            yield rows(parts)


def _comparable(one: Column, other: Column) -> Column:
    """Whether sets of two sizes can be similar at all."""
    return F.least(one, other) * WHOLE >= F.greatest(one, other) * PART


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, other, sizes = (batch.column(i) for i in (2, 3, 4))
        keep = [may_link(a.as_py(), b.as_py(), n.as_py()) for a, b, n in zip(one, other, sizes, strict=True)]
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [shingles(words) for _, words in words_of(batch.column(0), lower=True)]
        for low in range(0, len(kept), 500):
            part = kept[low : low + 500]
            nodes = signed(np.array([_set_key(x) for x in part], np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array([x.tobytes() for x in part], pa.binary())], names=["node", "items"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole sets are similar."""
    for batch in batches:
        keep = []
        for one, other in zip(batch.column(2), batch.column(3), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            shared = len(a) + len(b) - len(np.union1d(a, b))
            keep.append(WHOLE * shared >= PART * (len(a) + len(b) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _whole_sets(wanted: DataFrame, described: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingles of each wanted `node`, from one text that has them."""
    ids = described.join(wanted.distinct(), "node", "left_semi").groupBy("node").agg(F.min("id").alias("id")).select("id").distinct()
    texts = docs.join(ids, docs["id"].eqNullSafe(ids["id"]), "left_semi").select("text")
    return settle(texts.mapInArrow(_sets, "node bigint, items binary").dropDuplicates(["node"]), "shingle-sets")


def _links(pairs: DataFrame, described: DataFrame, docs: DataFrame) -> DataFrame:
    """The distinct pairs `a`, `b` of nodes that are similar."""
    nodes = described.groupBy("node").agg(F.min("id").alias("id"), F.first("bits").alias("bits"), F.first("size").alias("size"))
    known = lambda side: nodes.select(F.col("node").alias(side), F.col("bits").alias(f"{side}_bits"), F.col("size").alias(f"{side}_size"))
    likely = settle(
        pairs.join(known("a"), "a").join(known("b"), "b")
        .select("a", "b", "a_bits", "b_bits", (F.col("a_size") + F.col("b_size")).alias("sizes"))
        .mapInArrow(_prune, "a bigint, b bigint"),
        "likely-pairs",
    )
    sets = _whole_sets(likely.select(F.col("a").alias("node")).union(likely.select("b")), described, docs)
    side = lambda name: sets.select(F.col("node").alias(name), F.col("items").alias(f"{name}_items"))
    return settle(
        likely.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_items", "b_items").mapInArrow(_verify, "a bigint, b bigint"),
        "similar-pairs",
    )


def near_copy_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the size of its shingle set and its group.

    `component_id` is the smallest key that the document reaches over links,
    itself included. Words are split at blanks and A to Z count as a to z. Null
    and empty texts have no shingles and no links. Repeated rows are linked as
    equal texts are. Keys must be integers; a null key never names a group that
    has another key. An empty table gives an empty result.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    first = settle(docs.mapInArrow(_describe, "id bigint, size bigint, node bigint, bits binary, counter array<bigint>, counts array<bigint>"), "shingled")
    described = first.where("counts is null")
    counted = first.where("counts is not null").select(F.explode(F.arrays_zip("counter", "counts")).alias("x"))
    counted = counted.groupBy("x.counter").agg(F.sum("x.counts").alias("n")).toArrow()
    load = np.zeros(COUNTERS, np.int64)
    load[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    index = docs.select("text").mapInArrow(partial(_index, load=load), "signature bigint, split int, node bigint, size bigint, common bigint, place int")
    entry = Window.partitionBy("signature", "split")
    one = F.struct("common", "node", "size")
    shared = settle(
        index.withColumn("low", F.min(one).over(entry)).withColumn("high", F.max(one).over(entry))
        .where("split >= 0 or low.node <> high.node"),
        "shared-signatures",
    )
    linked = _lead_links(shared, described, docs)
    grouped = components(linked)
    entries = _unmet(_open_entries(shared, grouped))
    top = settle(
        entries.groupBy("signature").agg(
            F.count(F.lit(1)).alias("nodes"), F.max(F.struct(F.coalesce("common", F.lit(0)), "node"))["node"].alias("leader")
        ),
        "entry-leaders",
    )
    few = entries.join(top.where(F.col("nodes") <= PAIRED), "signature", "left_semi")
    many = entries.join(top.where(F.col("nodes") > PAIRED), "signature")
    differing = _differences(many, described, docs, load)
    led = differing.where("linked").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
    apart = _apart(few, described).union(_apart_from_leader(differing)).distinct()
    found = _links(apart.join(linked.union(led).distinct(), ["a", "b"], "left_anti"), described, docs)
    # The first groups stand for their links, so that only new links are followed.
    return _grouped(described, components(grouped.union(led).union(found).toDF("a", "b"))).withColumnsRenamed({"id": key, "size": "n_shingles"})


def _lead_links(shared: DataFrame, described: DataFrame, docs: DataFrame) -> DataFrame:
    """Links of each node with the leader it shares most entries with, and between leaders of one entry."""
    leaders = shared.where("split >= 0 and node = high.node").select("signature", F.struct("common", "node", "size").alias("own"))
    top = leaders.groupBy("signature").agg(F.max("own").alias("lead"))
    across = leaders.join(top, "signature").select("own.node", "own.size", F.lit("top").alias("kind"), "lead")
    led = shared.selectExpr("node", "size", "stack(2, 'low', low, 'high', high) AS (kind, lead)")
    return _links(_best(across.union(led)).distinct(), described, docs)


def _best(led: DataFrame) -> DataFrame:
    """Each node with the comparable leader of each kind that it meets most often."""
    pairs = led.where((F.col("node") != F.col("lead.node")) & _comparable(F.col("size"), F.col("lead.size")))
    met = pairs.groupBy("kind", "node", F.col("lead.node").alias("other")).count()
    best = met.groupBy("kind", "node").agg(F.max(F.struct("count", "other"))["other"].alias("other"))
    return best.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))


def _open_entries(shared: DataFrame, grouped: DataFrame) -> DataFrame:
    """Rows of the entries whose nodes are still in different components.

    The shingles of a passage that several texts share have the same nodes, and so
    give the same pairs: of all entries that hold the same nodes, the first in the
    order of shingles stays. `place` is where a rare shingle comes in the order of its set;
    for frequent ones it is 0 in entries of the set's own scale, which so come first.
    `nodes` is the size of the entry and `alike` the number of those it stands for.
    """
    rows = shared.select(
        "signature", "node", "size", "place",
        F.when(F.col("split") >= 0, F.col("common")).alias("common"), (F.col("size") - F.col("common")).alias("n_rare"),
    ).distinct()
    rows = rows.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    nodes = [F.sum(F.xxhash64("node", F.lit(seed)).cast("decimal(20)")).alias(f"nodes{seed}") for seed in (1, 2)]
    torn = rows.groupBy("signature", F.col("common").isNull().alias("rare")).agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.sum("place").alias("place"), F.count(F.lit(1)).alias("nodes"), *nodes
    )
    first = torn.where("low <> high").groupBy("rare", "nodes1", "nodes2").agg(
        F.min(F.struct("place", "signature"))["signature"].alias("signature"), F.max("nodes").alias("nodes"), F.count(F.lit(1)).alias("alike")
    )
    first = first.groupBy("signature").agg(F.max("nodes").alias("nodes"), F.sum("alike").alias("alike"))
    return settle(rows.join(first, "signature"), "open-entries")


def _unmet(entries: DataFrame) -> DataFrame:
    """The entries without the nodes of large ones that meet all similar nodes in small ones.

    Similar sets lack at most a quarter of each other, so the first rare shingles that
    they share are in both prefixes: one more than `further` gives for the smaller
    set, if they have as many. Of a node in fewer large entries, one of these is small.
    """
    large = F.col("nodes") > PAIRED
    held = entries.where(large & F.col("common").isNull()).groupBy("node").agg(F.sum("alike").alias("held"))
    shared = f"least(n_rare - size * {WHOLE - PART} div {WHOLE}, 2 + (size * {PART} div {WHOLE}) div {FURTHER})"
    rows = entries.join(held, "node", "left").where(~large | (F.coalesce("held", F.lit(0)) >= F.expr(shared)))
    return settle(rows.drop("held", "n_rare", "nodes", "alike"), "unmet-entries")


def differences(found: np.ndarray, lead: np.ndarray, load: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Where a set differs from a leader's, as far as it must be indexed to meet all sets that it links with.

    Gives the number of differing shingles, the least number of them that it shares
    with a similar set that doesn't link with the leader, the shingles to index and
    how many of the differences are left from each one on.

    Let x and y be similar, p the leader and D(x) the shingles that only one of x
    and p has. The shingles that only one of x and y has are those in one of D(x) and D(y).
    These are at most a seventh of |x| + |y|, so D(x) and D(y) share at least
    half of |D(x)| + |D(y)| - (|x| + |y|) / 7, which is above 0 unless both link with p.
    D(x) is ordered: first what x adds, rare shingles first, then what it lacks.
    The first shared difference has enough others behind it. If it is an added one,
    y lacks all that x adds before it, which is a quarter of x at most. If not, x and
    y share nothing that p lacks, and what x lacks before it is in y: a third of x at most.
    """
    added, lacking = np.setdiff1d(found, lead, assume_unique=True), np.setdiff1d(lead, found, assume_unique=True)
    added = added[np.argsort(load[counter_of(added)], kind="stable")]
    total, sizes = len(added) + len(lacking), len(found) + len(lead)
    share, gap = WHOLE + PART, WHOLE - PART
    least = (share * total + gap * (len(lead) - len(found))) // (2 * share) + 1
    needed = least if share * total <= gap * sizes else max(1, -((gap * sizes - share * total) // (2 * share)))
    first = min(len(added), len(found) * gap // WHOLE + 1, max(0, total - needed + 1))
    behind = (gap * (len(lead) - len(lacking)) - PART * len(added)) // PART
    second = max(0, min(len(lacking), len(found) * gap // PART + 1, behind + 1, total - needed + 1 - len(added)))
    rest = np.concatenate([total - np.arange(first), len(lacking) - np.arange(second)])
    return total, least, np.concatenate([added[:first], lacking[:second]]), rest


def _differ(batches: Iterator[pa.RecordBatch], load: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for one, other in zip(batch.column(3), batch.column(4), strict=True):
            found, lead = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            total, least, items, rest = differences(found, lead, load)
            linked = (WHOLE + PART) * total <= (WHOLE - PART) * (len(found) + len(lead))
            rows.append((len(found), total, least, linked, folded_bitmap(bitmap(found)), signed(items), rest))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), *[pa.list_(pa.int64())] * 3)
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], *columns],
            names=["node", "leader", "component", "size", "total", "least", "linked", "folded", "items", "rest"],
        )


def _differences(entries: DataFrame, described: DataFrame, docs: DataFrame, load: np.ndarray) -> DataFrame:
    """A row for each node and leader of its entries, with the differences to index."""
    led = settle(entries.where("node <> leader").select("node", "leader", "component").distinct(), "led-nodes")
    sets = _whole_sets(led.select("node").union(led.select("leader")), described, docs)
    both = led.join(sets, "node").join(sets.select(F.col("node").alias("leader"), F.col("items").alias("lead_items")), "leader")
    schema = (
        "node bigint, leader bigint, component bigint, size bigint, total bigint, least bigint, linked boolean, "
        "folded array<bigint>, items array<bigint>, rest array<bigint>"
    )
    return settle(both.select("node", "leader", "component", "items", "lead_items").mapInArrow(partial(_differ, load=load), schema), "differences")


def _apart_from_leader(differing: DataFrame) -> DataFrame:
    """Pairs that share enough of their differences from a leader to be similar; one of them doesn't link with it."""
    rows = differing.select("*", F.explode(F.arrays_zip("items", "rest")).alias("x")).select(
        "leader", "x.items", "x.rest", "node", "component", "size", "total", "linked", "folded", (F.col("x.rest") >= F.col("least")).alias("early")
    )
    other = rows.where("not linked").select("leader", "items", *(F.col(c).alias(f"other_{c}") for c in rows.columns[2:]))
    share, gap = WHOLE + PART, WHOLE - PART
    return (
        rows.where("early").join(other, ["leader", "items"])
        .where("component <> other_component and (linked or (other_early and node < other_node))")
        .where(_comparable(F.col("size"), F.col("other_size")))
        .where(f"{share} * (total + other_total) - {gap} * (size + other_size) <= {2 * share} * least(rest, other_rest)")
        .where(f"({DIFFERING}) * {share} <= {gap} * (size + other_size)")
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
    )


def _apart(entries: DataFrame, described: DataFrame) -> DataFrame:
    """All pairs that share an entry, may be similar and are in different components.

    Sets that share a rare shingle meet in the entry of one. So those that meet in
    an entry of frequent ones matter only if they can be similar by those alone.
    And of the rare shingles that two similar sets share, the first leaves enough
    shingles behind it in both, and the next ones that both are indexed under hardly fewer. Sets of one scale meet in its entries and those of
    the next; the first are enough. Last, the folded bitmaps must allow a link as in
    `may_link`, so that texts that share no more than a passage give no row.
    """
    bitmaps = described.join(entries.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("bits").alias("bits"))
    entries = entries.join(bitmaps.mapInArrow(_fold, "node bigint, folded array<bigint>"), "node")
    other = entries.select("signature", *(F.col(c).alias(f"other_{c}") for c in ("node", "size", "component", "common", "place", "folded")))
    enough = (WHOLE + PART) * F.least("common", "other_common") >= PART * (F.col("size") + F.col("other_size"))
    enough &= F.least("place", "other_place") == 0
    rest = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    rest += F.expr(f"1 + least(size, other_size) div {FURTHER}")
    early = (WHOLE + PART) * rest >= PART * (F.col("size") + F.col("other_size"))
    return (
        entries.join(other, "signature")
        .where("node < other_node and component <> other_component")
        .where(_comparable(F.col("size"), F.col("other_size")))
        .where(F.when(F.col("common").isNull(), early).otherwise(enough))
        .where(f"({DIFFERING}) * {WHOLE + PART} <= {WHOLE - PART} * (size + other_size)")
        .select(F.col("node").alias("a"), F.col("other_node").alias("b"))
        .distinct()
    )


def _grouped(described: DataFrame, grouped: DataFrame) -> DataFrame:
    rows = described.select("id", "size", "node").join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = rows.where("size > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return rows.join(least, "component", "left").select(
        "id", "size", F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those whose group has a smaller key; repeated rows stay once."""
    dropped = settle(near_copy_groups(docs).where("component_id <> doc_id").select("doc_id").distinct(), "dropped-copies")
    return drop_repeated_rows(docs.join(dropped, "doc_id", "left_anti").select(docs.columns))
