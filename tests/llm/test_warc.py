"""WARC archives: round trips, records that revisit others, and damaged files; all pages are made up for the tests."""

import gzip
import hashlib
import io

import pytest

from eventide.llm.warc import Record, WarcError, encode_record, read_archives, read_records, write_archives

DATE = "2024-01-01T00:00:00Z"


def _read(data: bytes) -> list[Record]:
    return list(read_records(io.BytesIO(data)))


def test_records_are_members_that_read_one_by_one():
    payloads = [b"", "ä\r\n\r\n".encode() * 3, bytes(range(256)) * 5000]
    data = [encode_record(f"urn:page:{i}", f"http://a/ {i}\n", p, DATE) for i, p in enumerate(payloads)]
    assert [gzip.decompress(d).startswith(b"WARC/1.1\r\n") for d in data] == [True] * 3
    assert [r.payload for r in _read(b"".join(data))] == payloads
    assert _read(data[1])[0].fields["warc-target-uri"] == "http://a/%201%0A"
    assert _read(b"") == []


def test_damage_is_noticed():
    record = encode_record("urn:page:1", "http://a/", b"some payload", DATE)
    text = gzip.decompress(record)
    for damaged in (record[:-9], record + b"xy", gzip.compress(text.replace(b"some", b"same")), gzip.compress(text[:-1]),
                    gzip.compress(text + b"x"), gzip.compress(text.replace(b"WARC/1.1", b"HTTP/1.1")), gzip.compress(text[:30])):
        with pytest.raises(WarcError):
            _read(damaged)


def test_pages_come_back_and_copies_revisit_the_last(spark, tmp_path):
    big, long = "ü" * 500, "x" * 3_000_000
    rows = [(1, "http://a/", big), (5, "http://b/", big), (5, "http://b/", big), (3, None, big), (7, "u", "ü" * 499), (8, "u", "ü" * 499),
            (9, "u", None), (10, "u", ""), (None, "u", big), (11, "u", long), (12, "u", long + "y"), (None, "v", "z" * 1000), (None, "v", "z" * 1000)]
    pages = spark.createDataFrame([(*r, "n", 1) for r in rows], "page_id long, url string, html string, digest string, original int")
    path = f"{tmp_path}/archives"
    write_archives(pages.repartition(3), path)
    expected = []
    for page_id, url, html in rows:
        data = (html or "").encode()
        revisits = html == big and page_id != 5
        expected.append((page_id, url, "revisit" if revisits else "response", 5 if revisits else None, len(data),
                         hashlib.sha1(data).hexdigest(), None if revisits else data))
    found = [(*r[:6], None if r[6] is None else bytes(r[6])) for r in read_archives(spark, path).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert read_archives(spark, path, payloads=False).where("payload is not null").count() == 0


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
