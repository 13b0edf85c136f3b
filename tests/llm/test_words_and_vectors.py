"""Spelling variants, near-duplicate vectors and hard negatives against brute force on small, made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from ampline.llm import hard_negatives, spelling_variants, vector_copies


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("trie_letters", [64, 5])  # with 5, most words are compared by halves
def test_near_words(spark, trie_letters):
    draw = random.Random(1)
    words = sorted({"".join(draw.choices("abéx", k=draw.randint(1, 9))) for _ in range(400)} | {"a" * 70, "a" * 71})
    found = spelling_variants.near_words(spark.createDataFrame([(w,) for w in words], "word string"), trie_letters=trie_letters)
    expected = [(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit_apart(a, b)]
    assert sorted(tuple(sorted(r)) for r in found.collect()) == expected


def test_spelling_variants(spark):
    counts = {"letters": 200, "lettres": 9, "leters": 8, "lettters": 41, "letterss": 40, "leterss": 5, "ltters": 4, "short": 50,
              "planet": 30, "planer": 30, "planex": 6, "naïveté": 7}
    draw = Counter({w: n for w, n in counts.items()})
    rows = [(w, 0) for w in draw.elements()] + [(None, 0), ("", 0)]
    found = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    forms = {}
    for w, n in kept.items():
        near = sorted((-kept[o], o) for o in kept if one_edit_apart(w, o))
        forms[w] = near[0][1] if near and -near[0][0] >= 5 * n else None
        root = w
        assert found[w][0] == forms[w] and found[w][2:4] == (n, len(near))
    for w in kept:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w][1] == root and found[w][4] == kept.get(forms[w])
    assert set(found) == set(kept) and forms["leterss"] == "letterss" and found["leterss"][1] == "letters"
    assert forms["planex"] == "planer"
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ab-ABCDEFÉ x1straße", "w"), (2, None, "w"), (3, "", None)], "doc_id int, text string, word string")
    assert [tuple(r) for r in spelling_variants.letter_runs(docs).collect()] == [(1, "abcdefÉ"), (1, "straße")]


VECTORS = "vec_id bigint, embedding array<float>, label int, id string, size string"


def on_arc(start: float, step: float, count: int, size: int = 8) -> list[list[float]]:
    """Vectors along an arc, so that only near ones link but all are connected."""
    angles = [start + step * i for i in range(count)]
    return [[3 * math.cos(a), 3 * math.sin(a)] + [0.0] * (size - 2) for a in angles]


def test_vector_copies(spark):
    noise = np.random.default_rng(5)
    base = noise.standard_normal(8)
    tight = [(base + 0.02 * noise.standard_normal(8)).tolist() for _ in range(300)]
    loose = on_arc(0.1, 0.05, 40)
    vectors = [(v, 1) for v in tight + loose] + [(v, 2) for v in loose[:3]] + [(v, None) for v in loose[:2]]
    vectors += [(None, 1), ([0.0] * 8, 1), ([math.nan] * 8, 1), ([None] + [1.0] * 7, 1), ([], 1), (loose[0][:4], 1), (loose[0][:4], 1)]
    random.Random(3).shuffle(vectors)
    rows = [(i, v, label, "x", None) for i, (v, label) in enumerate(vectors)]
    rows += [rows[0], (None, loose[0], 1, "x", None)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_copies.vector_copies(spark.createDataFrame(rows, VECTORS), window=40).collect()}
    usable = {i: (np.float32(v).astype(float), label) for i, v, label, *_ in rows[:-1]
              if label and v and None not in v and np.isfinite(v).all() and any(v)}
    linked = {i: [j for j, (w, other) in usable.items() if i != j and label == other and len(v) == len(w)
                  and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93] for i, (v, label) in usable.items()}
    for i in range(len(vectors)):
        seen, todo = {i}, [i]
        while todo:
            new = set(linked.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        assert found[i] == (len(linked.get(i, [])), min(seen), min(seen) == i)
    assert len(found) == len(vectors)
    assert vector_copies.vector_copies(spark.createDataFrame([], VECTORS)).count() == 0


def test_links_at_the_threshold_are_found(spark):
    """Lone pairs just above the threshold, among many other vectors: windows are small, so passes must find them."""
    draw = np.random.default_rng(7)
    first = draw.standard_normal((2000, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = draw.standard_normal((2000, 32))
    aside -= (aside * first).sum(1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    second = 0.935 * first + math.sqrt(1 - 0.935**2) * aside
    rows = [(2 * i + k, v.tolist(), 1) for i, pair in enumerate(zip(first, second)) for k, v in enumerate(pair)]
    found = vector_copies.vector_copies(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), window=32, recall=0.99)
    assert found.where("n_links > 0").count() >= 0.98 * len(rows)


@pytest.mark.parametrize("size, scale", [(6, 1), (64, 256), (1500, 30_000)])
def test_scores_are_exact(size, scale):
    draw = np.random.default_rng(size)
    left, right = (draw.integers(-scale, scale + 1, (n, size)) for n in (7, 9))
    left[0], right[0], right[1] = scale, scale, -scale
    primes = hard_negatives.primes_for(size, size * scale * scale)
    exact = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in right] for x in left]
    found = hard_negatives.scores(hard_negatives.residues(left, primes), hard_negatives.residues(right, primes), primes)
    assert found.tolist() == exact


def test_hard_negatives(spark):
    draw = random.Random(11)
    rows = [(i, [draw.choice([-0.5, 0.1, 0.4, 0.9, 1.3]) for _ in range(5)], draw.randint(0, 2), "x", None) for i in range(400)]
    odd = [(500, None, 1, "x", None), (510, [1.0] * 5, None, "x", None), (520, [math.inf] * 5, 1, "x", None), (530, [1.0, None], 1, "x", None),
           (540, [1.0, 1.0], 1, "x", None), (None, [1.0] * 5, 1, "x", None), (550, [], 1, "x", None)]
    found = hard_negatives.hard_negatives(spark.createDataFrame([*rows, *odd, rows[0]], VECTORS), lambda i: i % 10 == 0)
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows]
    expected = []
    for a, v, label in whole[::10]:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in whole if i != a)
        for high, p, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -high <= 100 * -s[0] <= 100 * -high]
            expected += [(a, p, k + 1, i, -high, -s) for k, (s, i, _) in enumerate(near[:5])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), lambda i: i % 10 == 0).count() == 0
