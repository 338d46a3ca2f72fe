"""Archives and their index: a round trip of every page."""

from __future__ import annotations

import gzip
import hashlib

from pawledger.llm import shared_files, warc
from pawledger.llm.shared_files import store


def test_url_keys():
    assert warc.url_key("https://www.Example.org:443/a?b=1") == "org,example)/a?b=1"
    assert warc.url_key("http://a.example.org:8080") == "org,example,a:8080)/"
    assert warc.url_key(None) == "" and warc.url_key("no url") == "no url" and warc.url_key("http://[x") == "http://[x"


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    same, long = "<p>é</p>" * 30, "x" * 300_000
    rows = [(i, f"http://h{i % 5}.example.org/{i % 50}", f"<html>{i}" + "y" * 100, "k") for i in range(1, 300)]
    rows += [(i, "http://hot.example.org/", same, "k") for i in range(300, 400)]
    rows += [(400, None, None, None), (401, "", "", "k"), (402, "odd url\n", long, "k"), (403, "http://a", "short", "k"),
             (404, "http://a", "short", "k"), (None, "http://b", same, "k"), (5, rows[4][1], rows[4][2], "k")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, key string")
    captures = warc.write_archives(pages)
    index = warc.CaptureIndex.build(captures)
    got = warc.read_records(index.lookup(pages)).collect()
    want = sorted((i or -1, u, (h or "").encode(), 300 if h == same and i not in (None, 300) else -1) for i, u, h, _ in rows)
    assert len(got) == len(want)
    by_id = {i: h for i, _, h, _ in want}
    assert sorted((r.id or -1, r.refers_to or -1) for r in got) == [(i, r) for i, _, _, r in want]
    for r in got:
        payload = by_id[r.id or -1]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert r.payload == (payload if r.record_type == "response" else None)
    one = spark.createDataFrame([("https://www.hot.example.org/",), ("http://missing.example.org/",)], "url string")
    assert sorted(r.id for r in index.lookup(one).collect()) == list(range(300, 400))
    first = captures.first()
    system, path = store(first.file)
    with system.open_input_stream(path, compression=None) as f:
        assert gzip.decompress(f.read()).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    index = warc.CaptureIndex.build(warc.write_archives(pages))
    assert warc.read_records(index.lookup(pages)).count() == 0


def test_shared_folder_is_where_spark_resolves_it(spark, monkeypatch):
    """A path without a scheme lies on the cluster's default file system."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    monkeypatch.setattr(shared_files, "work_dir", lambda spark, *parts: "/".join(["/shared/checkpoints", *parts]))
    conf.set("fs.viewfs.mounttable.cluster.link./shared", "file:///tmp")
    conf.set("fs.defaultFS", "viewfs://cluster/")
    try:
        assert shared_files.shared_folder(spark, "archives") == "viewfs://cluster/shared/checkpoints/archives"
    finally:
        conf.set("fs.defaultFS", before)
