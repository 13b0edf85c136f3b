"""SentencePiece encoding and decoding, with giant documents cut into chunks that are encoded in parallel.

Encoding finds the sequence of pieces with the highest total score. A chunk of a
document is summarised by a max-plus matrix: the best score from each place where
a piece may begin around its left edge to each such place around its right edge.
Products of these matrices are associative. They give, per document, the places
near the edges where the best sequence has a piece boundary, and every chunk is
then encoded on its own between its two boundaries.

Encoding is lossless: characters outside the vocabulary become byte pieces, and
decoding returns the exact text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

#: Documents longer than this many characters are cut into chunks of this size.
CHUNK = 1 << 15
MARK = "▁"
_LOW = -1e300


def unigram_model(model: bytes) -> bytes:
    """The model for best-score encoding, without a blank put before each text.

    A byte-pair model holds merge ranks, not log-probabilities. Its pieces get
    those of Zipf's law for their rank.
    """
    spec = proto.ModelProto.FromString(model)
    if spec.trainer_spec.model_type != proto.TrainerSpec.UNIGRAM:
        total = np.log(len(spec.pieces)) + 0.5772
        for rank, piece in enumerate(spec.pieces):
            if piece.type == proto.ModelProto.SentencePiece.NORMAL:
                piece.score = -float(np.log((rank + 2) * total))
        spec.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    spec.normalizer_spec.add_dummy_prefix = False
    spec.normalizer_spec.remove_extra_whitespaces = False
    return spec.SerializeToString()


class Pieces:
    """A vocabulary: encodes, decodes and summarises stretches of text."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=unigram_model(model))
        count = self.library.vocab_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(count)]
        self.scores = {
            self.library.id_to_piece(i).replace(MARK, " "): self.library.get_score(i) for i in range(count) if not special[i]
        }
        self.reach = max(map(len, self.scores), default=1)
        self.unknown = min(self.scores.values(), default=0.0) - 10.0
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.text |= {i: self.library.id_to_piece(i).replace(MARK, " ").encode() for i in range(count) if not special[i]}
        #: Whether a blank only ever begins a piece, so that a blank after a letter is always a boundary.
        self.breaks = all(" " not in piece.lstrip(" ") for piece in self.scores)
        self.mark = [self.bytes[b] for b in MARK.encode()]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Best pieces of each text. The library's own mark for a blank is spelled in bytes."""
        if not any(MARK in text for text in texts):
            return self.library.encode(texts, num_threads=1)
        found = []
        for text in texts:
            first, *others = self.library.encode(text.split(MARK), num_threads=1)
            found.append(first + [i for part in others for i in (*self.mark, *part)])
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that pieces spell."""
        return b"".join(map(self.text.__getitem__, ids)).decode()

    def best(self, text: str, start: int) -> np.ndarray:
        """Best score of every stretch of `text` from `start`."""
        scores = np.full(len(text) + 1, _LOW)
        scores[start] = 0.0
        for end in range(start + 1, len(text) + 1):
            top = scores[end - 1] + self.scores.get(text[end - 1], self.unknown)
            for begin in range(max(start, end - self.reach), end - 1):
                score = self.scores.get(text[begin:end])
                if score is not None and scores[begin] + score > top:
                    top = scores[begin] + score
            scores[end] = top
        return scores

    def matrix(self, text: str, left: int) -> np.ndarray:
        """Best scores of a chunk that follows `left` characters of the one before.

        Row i begins i characters before the left edge, column j ends j characters
        before the right edge. Where a blank forces a boundary, only the stretches
        from the edges to it are searched for every row.
        """
        size = self.reach
        found = np.full((size, size), _LOW)
        cuts = [i for i in range(left + 1, len(text)) if text[i] == " " and text[i - 1] != " "] if self.breaks else []
        ends = [len(text) - j for j in range(size) if len(text) - j >= left]
        if cuts and cuts[0] <= len(text) - size:
            first, last = cuts[0], max(c for c in cuts if c <= len(text) - size)
            tail = self.best(text[last:], 0)
            for i in range(min(size, left + 1)):
                head = self.best(text[left - i : first], 0)[-1]
                found[i, : len(ends)] = [head + tail[end - last] for end in ends]
            return found
        for i in range(min(size, left + 1)):
            scores = self.best(text, left - i)
            found[i, : len(ends)] = [scores[end] for end in ends]
        return found


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> Pieces:
    """The vocabulary of a model file's bytes, built once per Python worker."""
    return Pieces(model)


def product(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Max-plus product of two matrices."""
    return np.maximum((one[:, :, None] + other[None, :, :]).max(axis=1), _LOW)


def boundaries(matrices: list[np.ndarray]) -> list[int]:
    """How many characters before each right edge the best sequence has a boundary.

    Halves are combined before they are solved, so that the depth is the
    logarithm of the number of chunks. The whole starts and ends at its edges.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([product(*row[i : i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)])
    spans = [(0, 0)]
    for row in reversed(levels[:-1]):
        below = []
        for i, (begin, end) in enumerate(spans):
            if 2 * i + 1 < len(row):
                middle = int(np.argmax(row[2 * i][begin] + row[2 * i + 1][:, end]))
                below += [(begin, middle), (middle, end)]
            else:
                below.append((begin, end))
        spans = below
    return [end for _, end in spans]


def _summaries(batches: Iterator[pd.DataFrame], model: bytes) -> Iterator[pd.DataFrame]:
    pieces = pieces_of(model)
    for batch in batches:
        found = [pieces.matrix(text, left).tobytes() for text, left in zip(batch.text, batch.left, strict=True)]
        yield batch[["document", "chunk"]].assign(matrix=found)


def _solve(rows: pd.DataFrame, reach: int) -> pd.DataFrame:
    """Boundaries of one document. A text has at most 2 GB, so there are at most 65,536 matrices of 2 KB."""
    rows = rows.sort_values("chunk")
    ends = boundaries([np.frombuffer(m, np.float64).reshape(reach, reach) for m in rows["matrix"]])
    return rows[["document", "chunk"]].assign(early=[0, *ends[:-1]], late=ends)


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    """Encode the last column and put ids and the number of bytes that decode wrongly in its place."""
    pieces = pieces_of(model)
    for batch in batches:
        texts, low = batch.column(batch.num_columns - 1), 0
        while low < len(texts):
            part, held = [], 0
            while low + len(part) < len(texts) and held < 1 << 20:
                part.append(texts[low + len(part)].as_py() or "")
                held += len(part[-1])
            ids = pieces.encode(part)
            exact = [pieces.decode(i) == t for i, t in zip(ids, part, strict=True)]
            flat = np.fromiter((i for row in ids for i in row), np.int32, sum(map(len, ids)))
            offsets = np.concatenate([[0], np.cumsum([len(row) for row in ids])]).astype(np.int32)
            kept = [c.slice(low, len(part)) for c in batch.columns[:-1]]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*kept, lists, pa.array(exact)], names=[*batch.schema.names[:-1], "pieces", "exact"])
            low += len(part)


def encode(docs: DataFrame, model_file: str, *, key: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Rows of `pieces` for every document: the key, `chunk` from 0, `pieces` and `exact`.

    Joined in the order of `chunk`, the pieces are a best-scoring encoding of the
    text; between equal scores the choice may depend on the chunk size. `exact`
    tells that decoding gave the chunk's text back. Null and empty texts have one
    row without pieces. Repeated documents repeat in the result.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    reach = pieces_of(model).reach
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    long = F.char_length("text") > chunk
    schema = f"id {docs.schema[key].dataType.simpleString()}, chunk int, pieces array<int>, exact boolean"
    whole = rows.where(~long).select("id", F.lit(0).alias("chunk"), "text").mapInArrow(partial(_encoded, model=model), schema)
    cut = (
        rows.where(long)
        .groupBy("id", F.sha2("text", 256).alias("digest"))
        .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
        .select("id", "digest", "copies", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0)).alias("parts"))
        .repartition(F.col("id"), F.col("digest"))
        .select("id", "copies", F.to_json(F.struct("id", "digest")).alias("document"), F.posexplode(F.transform("parts", lambda part, i: F.struct(
            F.when(i > 0, F.right(F.get("parts", i - 1), F.lit(reach - 1))).otherwise("").alias("before"), part.alias("part")
        ))).alias("chunk", "piece"))
        .select("id", "copies", "document", "chunk", F.concat("piece.before", "piece.part").alias("text"), F.char_length("piece.before").alias("left"))
    )
    edges = (
        cut.select("document", "chunk", "text", "left")
        .mapInPandas(partial(_summaries, model=model), "document string, chunk int, matrix binary")
        .groupBy("document")
        .applyInPandas(partial(_solve, reach=reach), "document string, chunk int, early int, late int")
    )
    aligned = cut.join(edges, ["document", "chunk"]).withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select(
        "id", "chunk", F.expr("substring(text, left - early + 1, char_length(text) - left + early - late)").alias("text")
    )
    return whole.union(aligned.mapInArrow(partial(_encoded, model=model), schema)).withColumnRenamed("id", key)


def decode(encoded: DataFrame, model_file: str, *, key: str = "doc_id") -> DataFrame:
    """The `text` of each row of pieces; a long document has one row per chunk."""
    with open(model_file, "rb") as file:
        model = file.read()

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[key, "chunk"]].assign(text=[pieces_of(model).decode(list(ids)) for ids in batch.pieces])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "chunk", "pieces").mapInPandas(texts, f"{key} {kind}, chunk int, text string")


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
