"""Archives read back as written, whatever the payloads, and equal from run to run."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import re

import pytest

from prwatch.llm import warc

SCHEMA = "page_id long, url string, payload binary, digest string"


def read(spark, path):
    return {r["page_id"]: r for r in warc.read_archive(spark, path).collect()}


def test_round_trip_with_revisits_and_odd_rows(spark, work_dir):
    payloads = {1: b"<p>same</p>", 2: b"other\r\n\r\nWARC/1.1", 3: b"<p>same</p>", 4: None, 5: b"", 6: os.urandom(70_000), 9: b"<p>same</p>"}
    rows = [(i, None if i == 2 else f"http://a.example/{i}?q=x y\r\nz", bytearray(p) if p is not None else None, "x")
            for i, p in payloads.items()]
    warc.write_archive(spark.createDataFrame(rows, SCHEMA), work_dir)
    got = read(spark, work_dir)
    assert got.keys() == payloads.keys()
    for i, p in payloads.items():
        p = p or b""
        assert got[i]["payload_bytes"] == len(p)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(p).digest()).decode()
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {1: 9, 3: 9, 4: 5}
    assert bytes(got[6]["payload"]) == payloads[6]


def files(folder):
    return {f: open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.endswith(".warc.gz")}


def test_files_are_rolled_and_do_not_depend_on_partitions(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}", bytearray(hashlib.sha512(b"%d" % (i % 90)).digest() * 20), "x") for i in range(100)]
    pages = spark.createDataFrame(rows, SCHEMA)
    written = []
    for n in (1, 7):
        warc.write_archive(pages.repartition(n), str(tmp_path / str(n)), shard_bytes=40_000, max_file_bytes=4_000)
        written.append(files(tmp_path / str(n)))
    assert written[0] == written[1]
    assert len(written[0]) > 5
    assert all(len(data) <= 4_000 for data in written[0].values())
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for data in written[0].values())
    assert len(read(spark, str(tmp_path / "1"))) == 100


def test_small_payloads_can_stay_responses(spark, work_dir):
    rows = [(i, None, bytearray(b"tiny" if i < 2 else b"long enough"), "x") for i in range(4)]
    warc.write_archive(spark.createDataFrame(rows, SCHEMA), work_dir, min_revisit_bytes=5)
    assert [read(spark, work_dir)[i]["refers_to"] for i in range(4)] == [None, None, 3, None]


def test_repeated_rows_null_ids_and_empty_table(spark, tmp_path):
    rows = [(2, None, bytearray(b"a"), "x")] * 2 + [(1, None, bytearray(b"a"), "x"), (None, None, bytearray(b"a"), "x")]
    warc.write_archive(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"))
    got = warc.read_archive(spark, str(tmp_path / "a")).collect()
    assert sorted(((r["page_id"], r["refers_to"]) for r in got), key=str) == [(1, 2), (2, None), (2, None), (None, None)]
    warc.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "b"))
    assert warc.read_archive(spark, str(tmp_path / "b")).collect() == []


def test_damaged_archives_raise(spark, tmp_path):
    pages = spark.createDataFrame([(i, None, f"page {(i or 0) % 15}".encode() * 50) for i in [*range(20), 3, None, None]],
                                  "page_id long, url string, payload binary")
    out = tmp_path / "archive"
    warc.write_archive(pages, str(out))
    assert warc.read_archive(spark, str(out)).count() == 23
    file = next(out.glob("*.warc.gz"))
    whole = file.read_bytes()
    heads = b"".join(map(bytes, warc._inflated(io.BytesIO(whole))))
    ids = re.findall(rb"WARC-Record-ID: (\S+)", heads)
    assert len(ids) == len(set(ids)) == 24
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", heads)) <= set(ids)
    last = whole.rindex(b"\x1f\x8b\x08")
    for size, message in ((len(whole) - 20, "ends inside"), (last, "against the manifest")):
        file.write_bytes(whole[:size])
        with pytest.raises(Exception, match=message):
            warc.read_archive(spark, str(out)).count()
