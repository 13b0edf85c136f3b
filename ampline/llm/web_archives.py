"""Web archives (WARC) written from pages and read back as a table of chunks.

Payloads travel as rows of a record's identifier, a chunk number and some bytes,
in both directions, so no task holds a whole record. The digest and the length
are carried along from chunk to chunk. Pages whose payload another page has are
written as revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ampline.llm.common import settle
from ampline.session import fresh_folder

#: Bytes of payload in a row.
CHUNK = 1 << 20
#: A task begins a new archive file after so many bytes of payload.
FILE_BYTES = 1 << 28
_END = b"\r\n"


def base32(digest: bytes) -> str:
    """A digest as archives spell it."""
    return base64.b32encode(digest).decode()


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or of a plain local path."""
    return fs.FileSystem.from_uri(uri if ":" in uri else f"file://{uri}")


def _head(row: dict, address: str) -> bytes:
    """The lines before a payload: the record's own and those of the response it holds."""
    reply = _END.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % row["bytes"], b"", b""])
    revisit = row["refers_to"] is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if row['id'] is None else row['id']}>",
        f"WARC-Target-URI: {address}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base32(bytes.fromhex(row['digest']))}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(reply) + (0 if revisit else row['bytes'])}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
        ]
    return "\r\n".join(lines).encode() + _END * 2 + reply


def _write(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    """Write the chunks of a partition, which come in order, and name the files that are complete.

    Files get new names on every attempt, and only those that this result names
    count, so what a lost or repeated task leaves behind is never read.
    """
    store, path = _folder(uri)
    store.create_dir(path, recursive=True)
    raw = member = None
    name, size, files = "", 0, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["chunk"] == 0:
                if member:
                    member.write(_END * 2)
                    member.close()
                if raw and size > FILE_BYTES:
                    raw.close()
                    raw = None
                if not raw:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    raw = store.open_output_stream(f"{path}/{name}", compression=None)
                    files.append(name)
                member = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0)
                address = "".join((row["url"] or "").split())
                member.write(_head(row, address))
            if row["refers_to"] is None:
                member.write(row["data"])
                size += len(row["data"])
    if member:
        member.write(_END * 2)
        member.close()
        raw.close()
    yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], names=["file"])


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", payload: str = "html", least: int = 0, chunk: int = CHUNK) -> DataFrame:
    """Write a record per page into archives in `folder` and return the table of their file names.

    Of the pages with equal payloads of at least `least` bytes, the one with the
    largest key is a response and the others revisit it. Null payloads are empty.
    Rows that repeat the largest key are all responses; a null key is smaller than
    any other. An empty table makes no archive.
    """
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), body.alias("data"))
    rows = rows.withColumns({"digest": F.sha1("data"), "bytes": F.octet_length("data").cast("bigint")})
    # Only payloads that occur twice are joined with, so the other side stays small.
    kept = (
        rows.where(F.col("bytes") >= least).groupBy("digest", "bytes").agg(F.max("id").alias("keeper"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "bytes", "keeper")
    )
    marked = rows.join(kept, ["digest", "bytes"], "left").withColumn(
        "refers_to", F.when(~F.col("id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    )
    last = F.when(F.col("refers_to").isNull(), F.floor(F.greatest(F.col("bytes") - 1, F.lit(0)) / chunk)).otherwise(0)
    chunks = marked.select(
        "id", "url", "digest", "bytes", "refers_to", "data", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("chunk")
    ).withColumn("data", F.when(F.col("refers_to").isNull(), F.substring("data", F.col("chunk") * chunk + 1, F.lit(chunk))))
    return settle(chunks.mapInArrow(partial(_write, uri=folder), "file string"), "archive-files")


def _lines(stream) -> dict[str, str] | None:
    """Header lines up to an empty one; None at the end of the stream."""
    found, line = {}, stream.readline()
    while line == _END:
        line = stream.readline()
    if not line:
        return None
    while line not in (_END, b""):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
        line = stream.readline()
    return found


def read_records(stream, chunk: int = CHUNK, *, data: bool = True) -> Iterator[dict]:
    """The records of an uncompressed archive as rows of at most `chunk` bytes.

    Each row has the payload's length and digest up to and with its own bytes; the
    row marked `last` has those of the whole. A revisit's come from its headers.
    """
    while (head := _lines(stream)) is not None:
        kind, left = head.get("warc-type"), int(head.get("content-length", 0))
        row = {"record": head.get("warc-record-id", "").strip("<>"), "type": kind, "refers_to": head.get("warc-refers-to", "").strip("<>") or None}
        reply = {}
        if head.get("content-type", "").startswith("application/http"):
            begin = left
            lines = []
            while left and (not lines or lines[-1] != _END):
                lines.append(stream.readline(left))
                left -= len(lines[-1])
            reply = {k.strip().lower(): v.strip() for k, _, v in (x.decode("latin-1").partition(":") for x in lines)} if begin else {}
        if kind == "revisit":
            yield row | {"chunk": 0, "last": True, "data": None, "bytes": int(reply.get("content-length", 0)), "digest": head.get("warc-payload-digest", "").rpartition(":")[2]}
            stream.read(left)
            continue
        digest, size, number = hashlib.sha1(), 0, 0
        while True:
            part = stream.read(min(chunk, left))
            if left and not part:
                raise EOFError(f"the archive ends inside {row['record']}")
            left -= len(part)
            size += len(part)
            digest.update(part)
            yield row | {"chunk": number, "last": not left, "data": part if data else None, "bytes": size, "digest": base32(digest.digest())}
            number += 1
            if not left:
                break


def _read(batches: Iterator[pd.DataFrame], uri: str, data: bool) -> Iterator[pd.DataFrame]:
    store, path = _folder(uri)
    for batch in batches:
        for name in batch["file"]:
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for row in read_records(stream, data=data):
                    rows.append(row)
                    held += len(row["data"] or b"") + 200
                    if held > 8 << 20:
                        yield pd.DataFrame(rows)
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows)


def read_archives(files: DataFrame, folder: str, *, data: bool = True) -> DataFrame:
    """The chunk table of archives: `record`, `type`, `refers_to`, `chunk`, `last`, `data`, `bytes`, `digest`.

    Each file is one task's work. Without `data`, payloads are digested but not returned.
    """
    schema = "record string, type string, refers_to string, chunk int, last boolean, data binary, bytes bigint, digest string"
    return files.repartition(F.col("file")).mapInPandas(partial(_read, uri=folder, data=data), schema)


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive pages, read the archives back and describe each page's payload as found there."""
    folder = fresh_folder(spark, "archives")
    found = read_archives(write_archives(pages, folder), folder, data=False).where("last")
    number = lambda name: F.nullif(F.regexp_replace(name, "^urn:page:", ""), F.lit("")).cast("bigint")
    return found.select(
        number("record").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"),
    )
