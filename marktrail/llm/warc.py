"""Web archives: a deterministic sharded WARC writer, and a reader.

Records are sorted by page id and cut into shards whose number of records depends
only on how many there are, so the same pages always give the same files.  A task writes a shard's files
one after the other and starts the next when the compressed size is reached.
Each file is written under a temporary name and renamed when it is complete.
The files that count are those in the manifest, which Spark commits at the end;
what an interrupted task leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marktrail.functions.joins import broadcast_if_small
from marktrail.llm.ranks import with_rank

#: Shards are written in parallel, so they only grow once there are this many.
SHARDS = 200
#: Fewest and most records in a shard; the most fill more than one file.
SHARD_RECORDS = (5000, 2_000_000)
#: A file is closed once it holds this much compressed data.
FILE_BYTES = 1 << 30
#: Date in the headers; fixed, so that files can be reproduced.
RECORD_DATE = "2025-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_MANIFEST = "file string, records long, bytes long, sha256 string"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record, uncompressed."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {RECORD_DATE}",
    ]
    if url is not None:
        address = re.sub(r"[\x00-\x20\x7f]", lambda found: quote(found[0]), url)
        head.append(f"WARC-Target-URI: {address}")
    if revisit:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    head += [
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"WARC-Block-Digest: sha1:{_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def shard_size(records: int) -> int:
    """Records in each shard of an archive of so many."""
    least, most = SHARD_RECORDS
    return min(max(records // SHARDS, least), most)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; ``s3a``, Spark's name for S3, is also accepted."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


class _ShardWriter:
    """Writes one shard's files and remembers what each of them holds."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.folder = _store(folder)
        self.shard, self.file_bytes = shard, file_bytes
        self.finished: list[tuple[str, int, int, str]] = []
        self.sink = None

    def _open(self) -> None:
        self.name = f"pages-{self.shard:08d}-{len(self.finished):04d}.warc.gz"
        self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
        self.sink = self.store.open_output_stream(self.temporary, compression=None)
        self.records, self.size, self.sha = 0, 0, hashlib.sha256()

    def add(self, data: bytes) -> None:
        if self.sink is None:
            self._open()
        packed = gzip.compress(data, mtime=0)
        self.sink.write(packed)
        self.sha.update(packed)
        self.records += 1
        self.size += len(packed)
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.sink is None:
            return
        self.sink.close()
        self.sink = None
        final = f"{self.folder}/{self.name}"
        if self.store.get_file_info(final).type == fs.FileType.NotFound:
            self.store.move(self.temporary, final)
        else:
            # An earlier attempt of this task has already written the same file.
            self.store.delete_file(self.temporary)
        self.finished.append((self.name, self.records, self.size, self.sha.hexdigest()))


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_bytes: int = 0,
    shard_records: int | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a WARC record per page below the new, shared ``folder``; return its manifest.

    Among pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest id is a response and the others revisit it.  All other
    pages are responses.  A null payload is empty and a null url has no header.
    A page without an id revisits a page that has one; without such a page it is
    a response.  Rows that repeat the largest id are all responses.
    """
    spark = pages.sparkSession
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha", F.unhex(F.sha1("payload")))
    repeated = (
        rows.where(F.length("payload") >= revisit_bytes)
        .groupBy("sha")
        .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 and first is not null")
        .select("sha", "first")
        .checkpoint()
    )
    ranked = with_rank(rows.select("page_id"), "page_id")
    shard_records = shard_records or shard_size(ranked.count())
    starts = ranked.where((F.col("rank") % shard_records == 0) & F.col("page_id").isNotNull())
    # One id per shard but the first.
    bounds = np.array(sorted(row[0] for row in starts.where("rank > 0").select("page_id").collect()), np.int64)

    @F.pandas_udf("long")
    def shard_of(ids: pd.Series) -> pd.Series:
        known = ids.fillna(np.iinfo(np.int64).min).astype(np.int64)
        return pd.Series(np.searchsorted(bounds, known.to_numpy(), side="right"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None

        def manifest() -> pa.RecordBatch:
            writer.close()
            columns = zip(*writer.finished)
            return pa.record_batch([pa.array(column) for column in columns], names=["file", "records", "bytes", "sha256"])

        for batch in batches:
            for start in range(0, len(batch), 100):
                for row in batch.slice(start, 100).to_pylist():
                    if writer is None or writer.shard != row["shard"]:
                        if writer is not None:
                            yield manifest()
                        writer = _ShardWriter(folder, row["shard"], file_bytes)
                    revisit = row["first"] is not None and row["first"] != row["page_id"]
                    writer.add(record(row["page_id"], row["url"], row["payload"], row["first"], revisit))
        if writer is not None:
            yield manifest()

    written = (
        rows.join(broadcast_if_small(repeated), "sha", "left")
        .select(shard_of("page_id").alias("shard"), "page_id", "url", "payload", "first")
        .repartition("shard")
        .sortWithinPartitions("shard", "page_id", "url", "payload")
        .mapInArrow(write, _MANIFEST)
    )
    written.write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def _headers(source) -> dict[str, str]:
    found = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(source) -> Iterator[dict]:
    """Records of an uncompressed WARC stream, payloads checked against their digests."""
    while source.readline():
        head = _headers(source)
        block = source.read(int(head["content-length"]))
        source.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"(?im)^content-length: *(\d+)", http)[1])
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        revisit = head["warc-type"] == "revisit"
        if not revisit and (_digest(payload) != digest or len(payload) != size):
            raise ValueError(f"damaged record {head['warc-record-id']}")
        yield {
            "page_id": _page_id(head["warc-record-id"]),
            "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "refers_to": _page_id(head["warc-refers-to"]) if revisit else None,
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": None if revisit else payload,
        }


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the files in the manifest of ``folder``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and ``payload``, which is null for a
    revisit.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as source:
                    held = []
                    for found in read_records(source):
                        held.append(found)
                        if len(held) == 100:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held = []
                    yield pa.RecordBatch.from_pylist(held, schema)

    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    # A stated number of tasks is kept, however small the list of names is.
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(read, _RECORDS)
