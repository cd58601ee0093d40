"""Web pages as WARC archives: deterministic shards, regenerated headers, one copy of each payload.

Pages are sorted by id into ranges and written by one task per range, which starts a new file
whenever the compressed size reaches its target. The same pages give the same files, byte for
byte. Tasks write under names of their own; once all are done, the files that the tasks of the
finished job reported get their final names, and the manifest written last says which files
count. Leftovers of lost tasks are never in it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.tables import widened
from roadflow.session import stored

FILE_BYTES = 8 << 20  # of a compressed file, about; a usual range fills several
SHARD_BYTES = 64 << 20  # of html in a range
MIN_REVISIT_BYTES = 100

#: Ids of which the borders of ranges are chosen, at most about.
_SAMPLED_IDS = 20_000

_MANIFEST = "file string, temporary string, records long, bytes long, sha256 string"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, html string")


def _files(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def _range_borders(pages: DataFrame, shards: int) -> list[int]:
    """Ids that divide the pages into ranges of about equal count, the same in every run."""
    every = max(1, pages.count() // _SAMPLED_IDS)
    sample = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").distinct()
    ids = sorted(r.page_id for r in sample.collect())
    return sorted({ids[len(ids) * i // shards] for i in range(1, shards)}) if ids else []


def _revisits(pages: DataFrame) -> DataFrame:
    """(page_id, copied, refers_to): pages, with their payload's digest, that repeat one with a smaller id."""
    content = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(content, 256).alias("digest"), F.octet_length(content).alias("size"))
    first = digests.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(first, "digest").where("page_id > refers_to").select(
        "page_id", F.col("digest").alias("copied"), "refers_to").distinct()


def _record(page_id: int, url: str | None, payload: bytes, originals: dict[str, int], date: str) -> bytes:
    """One compressed record; ``originals`` has the page to refer to for each digest that this page copies."""
    digest = hashlib.sha256(payload).hexdigest()
    refers_to = originals.get(digest)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe='%/:?#[]@!$&()*+,;=~')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join([*headers, "", ""]).encode() + block + b"\r\n\r\n", 6, mtime=0)


class _Archive:
    """One file being written under a temporary name."""

    def __init__(self, folder: str, name: str):
        self.name, self.temporary = name, f"{name}.{uuid.uuid4().hex}.tmp"
        files, path = _files(folder)
        files.create_dir(path, recursive=True)
        self.stream, self.digest = files.open_output_stream(f"{path}/{self.temporary}", compression=None), hashlib.sha256()
        self.records = self.bytes = 0

    def add(self, record: bytes) -> None:
        self.stream.write(record)
        self.digest.update(record)
        self.records += 1
        self.bytes += len(record)

    def close(self) -> pa.RecordBatch:
        self.stream.close()
        row = self.name, self.temporary, self.records, self.bytes, self.digest.hexdigest()
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row],
                                          names=["file", "temporary", "records", "bytes", "sha256"])


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES,
               shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Archive (page_id, url, html) in ``folder``, a new folder that all executors reach; return the manifest.

    A null html is an empty payload. Of equal payloads of at least 100 bytes the page with the
    smallest id gets a response record and the others revisit it. ``date`` stands in every record,
    since pages carry none. Rows without an id are left out, and a repeated row gives a record
    each time.
    """
    pages = pages.select("page_id", "url", "html").where("page_id is not null")
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    borders = np.array(_range_borders(pages, total // shard_bytes + 1), np.int64)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = np.searchsorted(borders, batch.column(0).to_numpy(), "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)],
                                             names=[*batch.schema.names, "shard"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, current, number = None, None, 0
        copier, originals = None, {}
        for batch in batches:
            for page_id, url, html, copied, refers_to, shard in zip(*batch.columns, strict=True):
                page_id, shard = page_id.as_py(), shard.as_py()
                if page_id != copier:
                    copier, originals = page_id, {}
                if copied.is_valid:  # a note on the page's payload, which follows
                    originals[copied.as_py()] = refers_to.as_py()
                    continue
                if archive and (shard != current or archive.bytes >= file_bytes):
                    yield archive.close()
                    archive = None
                number, current = (number if shard == current else 0), shard
                if archive is None:
                    archive = _Archive(folder, f"pages-{shard:05d}-{number:05d}.warc.gz")
                    number += 1
                archive.add(_record(page_id, url.as_py(), (html.as_py() or "").encode(), originals, date))
        if archive:
            yield archive.close()

    # Notes on copies travel beside the pages, so that the html is shuffled only once.
    noted = pages.unionByName(_revisits(pages), allowMissingColumns=True)
    ranged = noted.mapInArrow(ranges, widened(noted.schema, "shard int"))
    sorted_pages = ranged.repartitionById(len(borders) + 1, "shard").sortWithinPartitions(
        "shard", "page_id", F.col("copied").isNull(), "url", "html")
    written = stored(sorted_pages.mapInArrow(write, _MANIFEST), "warc-files")

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        for batch in batches:
            for name, temporary in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                # A task that runs again finds the files it has renamed before.
                if files.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:
                    files.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch

    written.mapInArrow(publish, _MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    return written.sparkSession.read.parquet(f"{folder}/manifest")


def _parse(stream: io.BufferedReader) -> Iterator[tuple]:
    """The records of one archive, one at a time."""
    while stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = headers["WARC-Type"] == "revisit"
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = headers["WARC-Payload-Digest"].partition(":")[2]
        if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"{headers['WARC-Record-ID']}: the payload doesn't match its digest")
        yield (
            int(headers["WARC-Record-ID"].strip("<>").rpartition(":")[2]), headers["WARC-Target-URI"], headers["WARC-Type"],
            int(headers["WARC-Refers-To"].strip("<>").rpartition(":")[2]) if revisit else None, digest, size,
            None if revisit else payload.decode(),
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in the manifest; html is null for revisits. Digests are verified."""
    names = [x.split()[0] for x in _RECORD.split(", ")]
    kinds = pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _files(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for row in _parse(io.BufferedReader(stream, 1 << 20)):
                        rows.append(row)
                        size += len(row[-1] or "")
                        if size > 1 << 22 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names=names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names=names)

    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, _RECORD)
