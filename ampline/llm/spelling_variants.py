"""Spelling variants: words one edit apart, grouped under the form that is most used.

The words form a trie whose edges are rows. From every word a frontier of states
(word, position, node, edits) walks down that trie, one level per round: a state
either follows the word's own letter or spends its one edit on another letter or
on skipping a letter. Insertions need no states of their own, as the longer word
finds the shorter one by skipping.

An edge knows the letters that can follow it, so states without a way on are not
written, and it knows its word when only one lies below it, so a state ends there.
Rounds therefore number as many letters as two words have in common, not as many as
the longest word has.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampline.llm.common import settle

#: Letters of the Latin alphabets of Western Europe, with the two signs that lie among them.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Longer words are compared by halves: a trie over them would have as many levels as they have letters.
TRIE_LETTERS = 64
#: A level of the trie is broadcast only when it has been counted to hold no more edges than this.
BROADCAST_EDGES = 10_000


def letter_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shortest: int = 6) -> DataFrame:
    """`key` and `word`: every run of at least `shortest` letters, with A to Z in lower case.

    Null and empty texts have no runs. Runs are those of the whole text.
    """
    lowered = F.translate(F.col(text), UPPER, LOWER)
    runs = F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(key).alias(key), F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, *, shortest: int = 6, fewest: int = 5) -> DataFrame:
    """`word` and its number of occurrences `n`, for words long and frequent enough."""
    return (
        words.where(F.char_length("word") >= shortest)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= fewest)
    )


def _edges(words: DataFrame) -> DataFrame:
    """The trie: `node` and `child` are prefixes; `following` holds '' where the child is itself a word."""
    letters = words.selectExpr("word", "explode(sequence(0, char_length(word) - 1)) as depth").selectExpr(
        "depth",
        "substring(word, 1, depth) as node",
        "substring(word, 1, depth + 1) as child",
        "substring(word, depth + 2, 1) as next",
        "word",
    )
    return letters.groupBy("depth", "node", "child").agg(
        F.count(F.lit(1)).alias("below"), F.collect_set("next").alias("following"), F.min("word").alias("only")
    )


def _step(states: DataFrame, level: DataFrame, depth: int) -> DataFrame:
    """Every state's moves over the edges of one level; `found` is the word at which a state has ended."""
    exact = states.where("edits = 0")
    skipping = exact.where(
        f"char_length(word) = {depth + 1} or substring(word, {depth + 1}, 1) <> substring(word, {depth + 2}, 1)"
    )
    at_end = skipping.where(f"char_length(word) = {depth + 1} and ends")
    edited = states.where("edits = 1").select("word", "at", "node").union(
        skipping.selectExpr("word", f"{depth + 1} as at", "node")
    )
    following = edited.selectExpr("word", "at + 1 as at", "concat(node, substring(word, at + 1, 1)) as child").where(
        "at <= char_length(word)"
    )
    moved = following.join(level.drop("node"), "child").selectExpr(
        "word", "at", "child", "1 as edits", "below", "following", "only"
    )
    own = f"substring(word, {depth + 1}, 1)"
    branched = exact.join(level, "node").where(f"right(child, 1) >= {own}").selectExpr(
        "word", f"{depth + 1} as at", "child", f"int(right(child, 1) > {own}) as edits", "below", "following", "only"
    )
    return (
        moved.union(branched)
        .selectExpr(
            "word", "at", "child as node", "edits", "array_contains(following, '') as ends",
            "array_contains(following, substring(word, at + 1, 1)) as open", "below",
            f"""case when edits = 0 then null
                     when below = 1 and substring(only, {depth + 2}) = substring(word, at + 1) then only
                     when at = char_length(word) and array_contains(following, '') then child end as found""",
        )
        .where("found is not null or (below > 1 and open and at < char_length(word))")
        .select("word", "at", "node", "edits", "ends", "found")
        .union(at_end.selectExpr("word", "at", "node", "1", "ends", "node"))
    )


def _by_trie(words: DataFrame) -> list[DataFrame]:
    """Pairs of words one edit apart, by level of the trie."""
    edges = settle(_edges(words), "trie-edges", by="depth")
    sizes = {r["depth"]: r["count"] for r in edges.groupBy("depth").count().collect()}
    states = words.selectExpr("word", "0 as at", "'' as node", "0 as edits", "false as ends", "string(null) as found")
    found = []
    for depth in range(len(sizes)):
        level = edges.where(F.col("depth") == depth).drop("depth")
        if sizes[depth] <= BROADCAST_EDGES:
            level = F.broadcast(level)
        states = settle(_step(states.where("found is null"), level, depth), "trie-frontier")
        found.append(states.where("found is not null").select("word", F.col("found").alias("other")))
        if states.where("found is null").isEmpty():
            break
    return found


def _by_halves(words: DataFrame, longest: int) -> DataFrame:
    """Pairs with a word of more than `longest` letters: the half without the edit is equal in both."""
    sized = words.where(F.char_length("word") >= longest).selectExpr(
        "word", "explode(array(char_length(word), char_length(word) + 1)) as letters"
    )
    halves = sized.where(f"letters > {longest}").selectExpr(
        "word", "letters",
        "explode(array(struct(true as front, left(word, letters div 2) as half),"
        " struct(false as front, right(word, letters - letters div 2) as half))) as part",
    )
    other = halves.withColumnRenamed("word", "other")
    return (
        halves.join(other, ["letters", "part"])
        .where("word < other and greatest(char_length(word), char_length(other)) = letters")
        .where("levenshtein(word, other, 1) = 1")
        .select("word", "other")
        .distinct()
    )


def near_words(words: DataFrame, *, trie_letters: int = TRIE_LETTERS) -> DataFrame:
    """`word` and `other`, once for each two distinct words that one inserted, deleted or replaced letter turns into
    each other. `words` has a column `word` without nulls or repeats."""
    words = words.select("word")
    found = _by_trie(words.where(F.char_length("word").between(1, trie_letters)))
    return reduce(DataFrame.union, found, _by_halves(words, trie_letters))


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """`word` and `root`, the end of its chain of forms. A form is `ratio` times as frequent as its word, so chains are
    no longer than a logarithm of the highest count; each round doubles the distance covered."""
    roots = forms.selectExpr("word", "form as root")
    for _ in range(int(math.log(max(most, 1), ratio)).bit_length()):
        further = roots.selectExpr("word as root", "root as beyond")
        roots = settle(
            roots.join(further, "root", "left").selectExpr("word", "coalesce(beyond, root) as root"), "word-roots"
        )
    return roots


def spelling_variants(
    words: DataFrame, *, shortest: int = 6, fewest: int = 5, ratio: int = 5, trie_letters: int = TRIE_LETTERS
) -> DataFrame:
    """One row per word that is long and frequent enough, with the form it is a variant of.

    `words` has one row per occurrence in its column `word`; nulls count for nothing.
    Returns `word`, `form` (the most frequent near word, the smallest in code-point
    order among equals, if it is `ratio` times as frequent; else null), `root` (the
    end of the chain of forms; the word itself if it has none), `n`, `n_near` (near
    words) and `form_n`. No words give an empty result.
    """
    counted = settle(vocabulary(words, shortest=shortest, fewest=fewest), "vocabulary")
    pairs = settle(near_words(counted, trie_letters=trie_letters), "near-words")
    both = pairs.union(pairs.select("other", "word"))
    near = (
        both.join(counted.selectExpr("word as other", "n as other_n"), "other")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other"))).alias("best"))
        .selectExpr("word", "n_near", "best.other as form", "-best.col1 as form_n")
    )
    joined = counted.join(near, "word", "left").withColumn("is_variant", F.expr(f"form_n >= {ratio} * n"))
    known = settle(
        joined.selectExpr(
            "word", "if(is_variant, form, null) as form", "n", "coalesce(n_near, 0L) as n_near",
            "if(is_variant, form_n, null) as form_n",
        ),
        "word-forms",
    )
    most = known.agg(F.max("n")).first()[0] or 0
    roots = _roots(known.where("form is not null"), most, ratio)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
