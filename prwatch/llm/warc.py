"""Web archives (WARC) written and read in parallel.

Records are sorted by key into shards whose bounds depend on the keys alone,
so the same pages always give the same files. Every record is a gzip member of
its own, and a file is closed before it would pass its compressed size limit.
A task writes under a temporary name and reports the file; only files in the
manifest, which Spark commits once per shard, are renamed to their final names.
What a lost executor left behind never becomes part of the archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from prwatch.llm import words

SHARD_BYTES = 64 << 20
MAX_FILE_BYTES = 64 << 20
BOUND_SAMPLE = 10_000
LEVEL = 4
DATE = "2020-01-01T00:00:00Z"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

MANIFEST = pa.schema([("name", pa.string()), ("temporary", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())])
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary())])
RECORDS_DDL = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
               "payload_bytes long, payload binary")


def write_archive(pages: DataFrame, out_dir: str, min_revisit_bytes: int = 0, shard_bytes: int = SHARD_BYTES,
                  max_file_bytes: int = MAX_FILE_BYTES, date: str = DATE) -> None:
    """Write ``pages`` (page_id, url, payload as binary) as WARC files under the new folder ``out_dir``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is stored as a response and the others as revisits of it. A
    null payload is an empty one. A row without an id is always a
    response. Rows that repeat the largest id and its payload are all
    responses. An empty table gives an archive without files. Other columns are
    ignored. ``out_dir`` must be a URI or path that every executor can write.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    digests = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    holders = (digests.where((F.col("size") >= min_revisit_bytes) & F.col("page_id").isNotNull())
               .groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
               .where("least < refers_to"))
    revisits = (digests.join(holders, "digest").where("page_id < refers_to")
                .select("page_id", "digest", "refers_to").distinct())

    bounds = _bounds(digests, shard_bytes)
    shard = F.size(F.filter(F.lit(bounds).cast("array<long>"), lambda b: b <= F.col("page_id")))
    rows = (revisits.select("page_id", "digest", "refers_to", F.lit(None).cast("string").alias("url"),
                            F.lit(None).cast("binary").alias("payload"))
            .union(pages.select("page_id", F.sha1("payload"), F.lit(None).cast("long"), "url", "payload"))
            .withColumn("shard", F.when(F.col("page_id").isNull(), 0).otherwise(shard))
            .repartition("shard").sortWithinPartitions("shard", "page_id", "digest", F.col("payload").isNotNull(), "url"))

    def write(batches):
        return words.batched(_files(words.column_rows(batches), out_dir, max_file_bytes, date), MANIFEST)

    (rows.select("shard", "page_id", "digest", "refers_to", "url", "payload")
     .mapInArrow(write, "name string, temporary string, bytes long, records long").write.parquet(f"{out_dir}/manifest"))

    def commit(batches):
        for batch in batches:
            store, root = _store(out_dir)
            for name, temporary in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if store.get_file_info(f"{root}/{name}").type == fs.FileType.NotFound:
                    store.move(f"{root}/{temporary}", f"{root}/{name}")
            yield batch

    files = pages.sparkSession.read.parquet(f"{out_dir}/manifest").select("name", "temporary")
    files.mapInArrow(commit, files.schema).write.format("noop").mode("overwrite").save()


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records of a committed archive; a revisit has no payload, but the size and digest of the one it refers to.

    Raises ``ValueError`` in the task when a response's payload does not have the digest its header states, or
    when a file is cut off or has another number of records than the manifest says.
    """
    files = spark.read.parquet(f"{out_dir}/manifest").select("name", "records")

    def read(batches):
        for batch in batches:
            store, root = _store(out_dir)
            for name, records in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for part in words.batched(_records(stream), RECORDS):
                        records -= part.num_rows
                        yield part
                if records:
                    raise ValueError(f"{name} has {-records:+} records against the manifest")

    return files.repartitionByRange(max(1, min(files.count(), 10_000)), "name").mapInArrow(read, RECORDS_DDL)


def _store(out_dir: str) -> tuple[fs.FileSystem, str]:
    uri = re.sub(r"^file:/+", "file:///", out_dir)
    return fs.FileSystem.from_uri(uri)


def _bounds(digests: DataFrame, shard_bytes: int) -> list[int]:
    """Ids at which shards begin, from the ids with the smallest hashes: a sample that is the same in every run."""
    total = digests.agg(F.sum("size")).first()[0] or 0
    sample = sorted(r[0] for r in digests.where("page_id is not null").select("page_id")
                    .orderBy(F.xxhash64("page_id"), "page_id").limit(BOUND_SAMPLE).collect())
    shards = min(len(sample), total // shard_bytes + 1)
    return sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if shards else []


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None)
    data = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _urn(page_id: int | None, digest: str, copy: int = 0) -> str:
    """A record's own id: the page's, if it has one, the payload's digest, and a number for rows that repeat both."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}:{copy}>"


def _members(rows, date: str) -> Iterator[tuple[int, bytes]]:
    """Shard and compressed record of each page; the row that names a revisit's response comes just before it."""
    target, last, copy = None, None, 0
    for shard, page_id, digest, refers_to, url, payload in rows:
        if payload is None:
            target = (page_id, digest, refers_to)
            continue
        revisit = target is not None and target[:2] == (page_id, digest)
        copy = copy + 1 if last == (page_id, digest) else 0
        last = (page_id, digest)
        block = HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
        yield shard, _record([
            ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _urn(page_id, digest, copy)), ("WARC-Date", date),
            ("WARC-Target-URI", None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~")),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
            ("WARC-Refers-To", _urn(target[2], digest) if revisit else None), ("WARC-Payload-Digest", f"sha1:{_sha1(payload)}"),
            ("WARC-Block-Digest", f"sha1:{_sha1(block)}"), ("Content-Type", "application/http; msgtype=response")], block)


def _files(rows, out_dir: str, max_file_bytes: int, date: str) -> Iterator[tuple[str, str, int, int]]:
    """Write the shards' files under temporary names and report each one."""
    store, root = _store(out_dir)
    info = b"software: prwatch\r\nformat: WARC File Format 1.1\r\n"
    stream, current, number, size, count, temporary = None, None, 0, 0, 0, ""
    for shard, member in _members(rows, date):
        if stream is not None and (shard != current or size + len(member) > max_file_bytes):
            stream.close()
            yield f"pages-{current:05d}-{number:05d}.warc.gz", temporary, size, count
            stream, number = None, number + 1
        if shard != current:
            current, number = shard, 0
        if stream is None:
            temporary = f"temporary/{uuid.uuid4().hex}"
            store.create_dir(f"{root}/temporary", recursive=True)
            stream = store.open_output_stream(f"{root}/{temporary}", compression=None)
            opening = _record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:file:{current}:{number}>"), ("WARC-Date", date),
                               ("Content-Type", "application/warc-fields")], info)
            stream.write(opening)
            size, count = len(opening), 0
        stream.write(member)
        size, count = size + len(member), count + 1
    if stream is not None:
        stream.close()
        yield f"pages-{current:05d}-{number:05d}.warc.gz", temporary, size, count


def _inflated(stream) -> Iterator[bytes]:
    """The records of a file of gzip members, one at a time."""
    member, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(member.decompress(data))
            data = member.unused_data
            if member.eof:
                yield b"".join(parts)
                member, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the file ends inside a record")


def _records(stream) -> Iterator[tuple]:
    page = re.compile(r"<urn:page:(-?\d+):")
    for record in _inflated(stream):
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        if fields["WARC-Type"] == "warcinfo":
            continue
        http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        response = fields["WARC-Type"] == "response"
        if response and (len(payload) != length or _sha1(payload) != digest):
            raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
        ids = [int(m[1]) if (m := page.match(fields.get(k, ""))) else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
        yield ids[0], fields.get("WARC-Target-URI"), fields["WARC-Type"], ids[1], digest, length, payload if response else None
