"""Quality rules evaluated once per document, then judged by versioned policies.

The ledger holds, per document, the measurements and one bit for each rule that
the document fails. A policy is a set of rules, so applying another policy, or
asking what a single rule costs, reads bits and never a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampline.llm.common import BLANK, let

#: Rules by bit position: name, and when a document fails it.
RULES = [
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "100 * n_symbols > 25 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
]
BASE = ("few_words", "repeated_words")
#: Versioned policies: the rules that reject a document. v2 also rejects some clean texts with repeated lines.
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "symbols"),
    "v2": tuple(name for name, _ in RULES),
}
WINDOW = 8


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in rules)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words which the text holds more than once."""

    def covered(starts: Column) -> Column:
        """Windows overlap: each adds the words up to the next window's start, eight at most."""
        step = lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW)))
        return F.aggregate(F.transform(starts, step), F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        """Starts of windows whose neighbour in sorted order is equal."""
        twin = lambda one, i: (F.get(ordered, i + 1)["window"] == one["window"]) | (
            (i > 0) & (F.get(ordered, i - 1)["window"] == one["window"])
        )
        starts = F.transform(F.filter(ordered, lambda one, i: F.coalesce(twin(one, i), F.lit(False))), lambda one: one["at"])
        return let(F.array_sort(starts), covered)

    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        return F.when(last < 1, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        )

    def count(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(let(ordered, repeated))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def ledger(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its measurements and `failed`, the bits of the rules it fails.

    Windows are compared by 64-bit hashes within one document. A null text has no
    words and counts as empty. Repeated rows are measured each for itself.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    counted = docs.select(
        key,
        F.regexp_extract_all(body, F.lit(f"[^{BLANK}]+"), F.lit(0)).alias("words"),
        F.char_length(F.regexp_replace(body, f"[{BLANK}]+", "")).alias("word_chars"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own"))).alias("lines"),
    )
    measured = counted.select(
        key,
        F.size("words").cast("bigint").alias("n_words"),
        F.col("word_chars").cast("bigint"),
        F.col("n_symbols").cast("bigint"),
        F.col("lines.all").cast("bigint").alias("n_lines"),
        (F.col("lines.all") - F.col("lines.own")).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
    )
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, (_, fails) in enumerate(RULES)]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("bigint"))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a document fails no rule of a policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(entries: DataFrame) -> DataFrame:
    """Per policy and rule, the documents that fail it and those that only this rule rejects.

    Documents are first counted by their bits, of which there are at most two to
    the number of rules, so this costs one narrow aggregation.
    """
    patterns = entries.groupBy("failed").agg(F.count(F.lit(1)).alias("documents"))
    cases = [
        F.struct(F.lit(version).alias("policy"), F.lit(name).alias("rule"), F.lit(mask(rules)).alias("mask"), F.lit(mask((name,))).alias("bit"))
        for version, rules in POLICIES.items()
        for name in rules
    ]
    rows = patterns.select("failed", "documents", F.explode(F.array(*cases)).alias("case"))
    total = lambda hit: F.sum(F.when(hit, F.col("documents")).otherwise(0))
    failed, bits, bit = F.col("failed"), F.col("case.mask"), F.col("case.bit")
    return rows.groupBy("case.policy", "case.rule").agg(
        total(failed.bitwiseAND(bit) != 0).alias("failing"),
        total(failed.bitwiseAND(bits) == bit).alias("rejected_by_it_alone"),
    )


def verdicts(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with the base rules' and one policy's verdict."""
    entries = ledger(docs)
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        passes(policy).alias("kept"),
        "failed",
    )


def keep_passing(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that a policy keeps, filtered where they are read."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("body"))
    return ledger(rows, key="row", text="body").where(passes(policy)).select("row.*")
