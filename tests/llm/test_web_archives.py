"""WARC archives read back, compared with the pages they were made from."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import stages, web_archives

# Made-up pages; some hold what looks like record ends and headers.
HTML = [None, "", "<p>a</p>", "<p>a</p>", "line\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "\r\n\r\n", "é🙂" * 50_000, " "]
PAGES = [(i, f"http://example.com/{i}", HTML[i % len(HTML)]) for i in range(100, 140)]
PAGES += [(7, None, "<p>a</p>"), (8, "http://example.com/new\r\nline", "only here"), (None, "http://example.com/", "no id")]


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def expected(pages, least_bytes):
    smallest = {}
    for page_id, _, html in pages:
        if page_id is not None and len((html or "").encode()) >= least_bytes:
            smallest[html or ""] = min(page_id, smallest.get(html or "", page_id))
    for page_id, _, html in pages:
        html = html or ""
        first = smallest.get(html, page_id) if page_id is not None else None
        kind = "revisit" if first != page_id else "response"
        yield str((page_id, len(html.encode()), digest(html), kind, first if kind == "revisit" else None))


@pytest.mark.parametrize("least_bytes, hot", [(0, 3), (0, 10_000), (5, 10_000)])
def test_pages_come_back_from_archives(spark, tmp_path, monkeypatch, least_bytes, hot):
    monkeypatch.setattr(stages.join_group_facts, "__defaults__", (hot,))
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 3000)
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").withColumn("members", F.lit(1))
    archives = web_archives.write_archives(pages.repartition(3), str(tmp_path), least_bytes)
    captures = web_archives.assemble_captures(web_archives.archive_records(archives))
    found = web_archives.resolve_revisits(stages.write_stage(captures, "captures")).collect()
    assert sorted(str((r.page_id, r.response.payload_bytes, r.payload_digest, r.response.record_type, r.refers_to))
                  for r in found) == sorted(expected(PAGES, least_bytes))
    html = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    for r in found:
        assert r.response.payload == (html[r.page_id] if r.response.record_type == "response" else None)
        assert r.request.id != r.metadata.id
    assert archives.agg(F.sum("captures")).first()[0] == len(PAGES)


def test_repeated_rows_each_give_a_capture(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://example.com", "x")] * 3 + [(2, "http://example.com", "x")] * 2,
                                  "page_id bigint, url string, html string")
    archives = web_archives.write_archives(pages, str(tmp_path))
    captures = web_archives.resolve_revisits(web_archives.assemble_captures(web_archives.archive_records(archives)))
    assert sorted((r.page_id, r.response.record_type, r.refers_to or 0) for r in captures.collect()) == \
        [(1, "response", 0)] * 3 + [(2, "revisit", 1)] * 2


def test_no_pages_no_archives(spark, tmp_path):
    archives = web_archives.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path))
    assert archives.count() == 0
    assert web_archives.assemble_captures(web_archives.archive_records(archives)).count() == 0


def test_each_record_is_a_gzip_member_and_damage_is_noticed():
    data = web_archives.capture_bytes(5, "http://example.com", b"<html>", False, "2026-01-01T00:00:00Z")
    records = list(web_archives.read_records(io.BytesIO(data)))
    assert [r.headers["warc-type"] for r in records] == ["request", "response", "metadata"]
    assert data.count(b"\x1f\x8b\x08") == 3
    plain = gzip.decompress(data)
    assert list(web_archives.read_records(io.BytesIO(plain))) == records
    for damaged in (data[:-20], plain[:-20]):
        with pytest.raises(ValueError):
            list(web_archives.read_records(io.BytesIO(damaged)))
    changed = next(r for r in web_archives.read_records(io.BytesIO(plain.replace(b"<html>", b"<HTML>"))) if b"HTML>" in r.block)
    with pytest.raises(ValueError):
        web_archives.record_row(changed, True)
