"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Rotating the vectors of three
neighbouring letters by their place and multiplying them gives the vector of a
trigram; the sum over a text's trigrams is its profile. A language's prototype is
the sum over its labelled texts, and a text has the language whose prototype is
nearest by cosine.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampline.llm.common import settle

#: Length of the vectors.
DIMENSIONS = 1024
#: Letter classes, 0 being anything that separates words. Letters beyond a to z share the rest by their code.
LETTERS = 48
SEGMENT = 1 << 17
_GRAMS = LETTERS**3


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """The class of every code point."""
    found = np.zeros(0x110000, np.uint8)
    for code in range(0x30000):
        character = chr(code)
        if character.isalpha():
            lowered = ord(character.lower()[0])
            found[code] = lowered - 96 if 97 <= lowered <= 122 else 27 + lowered % (LETTERS - 27)
        elif unicodedata.combining(character):
            found[code] = 255
    return found


@lru_cache(maxsize=1)
def gram_vectors() -> np.ndarray:
    """The vector of every trigram, one byte an entry."""
    letters = np.random.default_rng(20240229).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None, :]).reshape(_GRAMS, DIMENSIONS)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of a text and how often each occurs; none if it has no letters."""
    found = []
    for low in range(0, len(text), SEGMENT):
        codes = letter_classes()[np.frombuffer(text[low : low + SEGMENT].encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = codes[codes != 255].astype(np.int32)
        codes = np.concatenate([[0], codes, [0]])
        codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]  # one break between words
        if len(codes) >= 3:
            found.append((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:])
    return np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.int32), np.zeros(0, np.int64))


def profile(text: str) -> np.ndarray | None:
    """The bundled vector of a text, or None if it has no letters."""
    grams, counts = gram_counts(text)
    if not len(grams):
        return None
    return counts.astype(np.float32) @ gram_vectors()[grams].astype(np.float32)


def _sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per language and partition. Texts count by direction, so long ones don't drown the rest."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1), strict=True):
            vector = profile(text.as_py() or "")
            if vector is not None:
                unit = vector / max(float(np.linalg.norm(vector)), 1e-9)
                totals[lang.as_py()] = totals.get(lang.as_py(), 0.0) + unit.astype(np.float64)
    if totals:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals)), pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64()))], names=["lang", "profile"]
        )


def learn(docs: DataFrame) -> dict[str, list[float]]:
    """The prototype of each language from rows of `text` and non-null `lang`."""
    parts = docs.where("lang is not null").select("text", "lang").mapInArrow(_sum_profiles, "lang string, profile array<double>")
    sums = parts.select("lang", F.posexplode("profile").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    rows = settle(sums, "language-profiles").groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "x"))).alias("entries"))
    return {row.lang: [e.x for e in row.entries] for row in rows.toLocalIterator()}


def _nearest(batches: Iterator[pa.RecordBatch], prototypes: dict[str, list[float]]) -> Iterator[pa.RecordBatch]:
    languages = sorted(prototypes)
    known = np.array([prototypes[lang] for lang in languages], np.float32).reshape(len(languages), DIMENSIONS)
    known /= np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-9)
    for batch in batches:
        names, scores = [], []
        for text in batch.column(batch.num_columns - 1):
            vector = profile(text.as_py() or "") if languages else None
            if vector is None:
                names.append("und")
                scores.append(0.0)
                continue
            cosines = known @ vector / max(float(np.linalg.norm(vector)), 1e-9)
            names.append(languages[int(cosines.argmax())])
            scores.append(float(np.clip(cosines.max(), 0.0, 1.0)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)], names=[*batch.schema.names[:-1], "lang_pred", "score"])


def predict(docs: DataFrame, prototypes: dict[str, list[float]], *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, `lang_pred` and `score` (cosine, 0 to 1) of every row.

    Texts that are null or have no letters, and all texts when no language was
    learned, get `und` and 0. Between equal cosines the first language by name wins.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = f"id {kind}, lang_pred string, score double"
    return rows.mapInArrow(partial(_nearest, prototypes=prototypes), schema).withColumnRenamed("id", key)


def held_out(key: Column) -> Column:
    """A third of the documents, chosen by a checksum of the key, that nothing is learned from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 3 == 1


def identify(docs: DataFrame) -> DataFrame:
    """Learn languages from the documents that are not held out and predict those of all."""
    found = predict(docs, learn(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
