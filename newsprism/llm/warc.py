"""Web archives (WARC) written from and read back to a table of payload chunks.

Records of any size travel as rows (record identifier, chunk number, bytes). A reader streams an
archive block by block and emits each chunk with the digest of the payload so far, so neither a
row nor a task ever holds a whole record. Equal payloads are stored once: the record with the
largest page id is the response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.session import shared_dir

CHUNK = 1 << 20
_CHUNKS = (
    "archive string, record_id string, record_type string, refers_to string, declared_digest string,"
    " payload_bytes long, chunk long, bytes binary, digest_so_far string, is_last boolean"
)


def _digest(hasher) -> str:
    return base64.b32encode(hasher.digest()).decode()


def payload_chunks(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """One row per chunk of each page's payload, with the record headers on every row.

    ``refers_to`` names the page that holds the payload when this one repeats it. Only digests
    are grouped; the payloads stay where they were read. A null payload is empty.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    raw = F.unhex(F.sha1(payload))
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.hex(raw).alias("digest"), F.length(payload).cast("long").alias("n"))
    heads = (
        keyed.where(F.col("n") >= smallest)
        .groupBy("digest")
        .agg(F.max("page_id").alias("head"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    repeats = (
        keyed.where(F.col("n") >= smallest)
        .select("page_id", "digest")
        .join(heads, "digest")
        .where(F.col("page_id") != F.col("head"))
        .select(F.col("page_id").alias("_repeat"), "head")
        .distinct()
    )
    typed = keyed.join(repeats, F.col("page_id") == F.col("_repeat"), "left")
    stored = F.when(F.col("head").isNull(), F.col("n")).otherwise(0)
    last = F.greatest(F.ceil(stored / CHUNK) - 1, F.lit(0)).cast("int")
    return typed.select(
        "page_id", "url", "digest", "n", F.col("head").alias("refers_to"), "payload", F.explode(F.sequence(F.lit(0), last)).alias("chunk"), last.alias("last")
    ).withColumn(
        "payload",
        F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK))).otherwise(F.lit(b"")),
    )


def write_archives(pages: DataFrame, folder: str, smallest: int = 0) -> DataFrame:
    """Write the pages as gzip-compressed WARC files in ``folder``: (archive, records).

    Every task attempt writes a file of its own name and reports it only when it is complete, so
    files of lost or repeated attempts are never listed.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        path, records, out, squeeze = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(path, compression=None)
                if row.chunk == 0:
                    squeeze = zlib.compressobj(1, wbits=31)
                    revisit = not pd.isna(row.refers_to)
                    digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
                    head = [
                        "WARC/1.1",
                        f"WARC-Type: {'revisit' if revisit else 'response'}",
                        f"WARC-Record-ID: <urn:page:{'' if pd.isna(row.page_id) else int(row.page_id)}>",
                        "WARC-Date: 1970-01-01T00:00:00Z",
                        f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', row.url or '')}",
                        f"WARC-Payload-Digest: sha1:{digest}",
                        f"WARC-Payload-Length: {row.n}",
                        f"Content-Length: {0 if revisit else row.n}",
                    ]
                    if revisit:
                        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
                        head.append(f"WARC-Refers-To: <urn:page:{int(row.refers_to)}>")
                    out.write(squeeze.compress(("\r\n".join(head) + "\r\n\r\n").encode()))
                    records += 1
                out.write(squeeze.compress(row.payload))
                if row.chunk == row.last:
                    out.write(squeeze.compress(b"\r\n\r\n") + squeeze.flush())
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [path], "records": [records]})

    return payload_chunks(pages, smallest).mapInPandas(write, "archive string, records long")


class _Members(io.RawIOBase):
    """The unpacked bytes of a file of gzip members, read in blocks."""

    def __init__(self, source):
        self.source, self.member, self.rest = source, zlib.decompressobj(31), b""

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while True:
            if self.member.eof:
                self.rest, self.member = self.member.unused_data, zlib.decompressobj(31)
            packed = self.rest or self.source.read(1 << 16)
            if not packed:
                return 0
            found = self.member.decompress(packed, len(target))
            self.rest = self.member.unconsumed_tail
            if found:
                target[: len(found)] = found
                return len(found)


def records(source) -> Iterator[tuple]:
    """Chunks of the records of one archive stream, in order, in the columns after ``archive``."""
    stream = io.BufferedReader(_Members(source), 1 << 16)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        left, chunk, hasher = int(head["content-length"]), 0, hashlib.sha1()
        while True:
            part = stream.read(min(left, CHUNK))
            if left and not part:
                raise EOFError("an archive ends within a record")
            left -= len(part)
            hasher.update(part)
            yield (
                head["warc-record-id"], head["warc-type"], head.get("warc-refers-to"),
                head["warc-payload-digest"].removeprefix("sha1:"), int(head["warc-payload-length"]),
                chunk, part, _digest(hasher), not left,
            )
            chunk += 1
            if not left:
                break


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Stream the listed archives back as a chunked record table, one archive at a time a task."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = [c.split()[0] for c in _CHUNKS.split(", ")]
        for batch in batches:
            for path in batch["archive"]:
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as source:
                    for row in records(source):
                        rows.append((path, *row))
                        held += len(row[6]) + 200
                        if held >= 4 * CHUNK:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return archives.select("archive").mapInPandas(read, _CHUNKS)


def page_of(record: Column) -> Column:
    """The page id in a record identifier; null if it has none."""
    return F.regexp_extract(record, r"<urn:page:(-?\d+)>", 1).try_cast("long")


def archive_round_trip(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """Write the pages as archives under the shared work folder and list what they hold.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to). A response whose
    bytes do not have the digest in its header stops the job.
    """
    spark = pages.sparkSession
    folder = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, f"{folder}/warc", smallest).write.parquet(f"{folder}/list")
    listed = spark.read.schema("archive string, records long").parquet(f"{folder}/list")
    found = read_archives(listed, f"{folder}/warc").where("is_last").drop("bytes")
    right = (F.col("record_type") == "revisit") | (F.col("digest_so_far") == F.col("declared_digest"))
    digest = F.when(right, F.col("declared_digest")).otherwise(F.raise_error(F.concat(F.lit("damaged record "), "record_id")))
    return found.select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page_of(F.col("refers_to")).alias("refers_to")
    )
