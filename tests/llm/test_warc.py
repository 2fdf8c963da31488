import base64
import hashlib

import pyarrow as pa
import pytest

from strata.llm import warc
from strata.session import new_scratch_dir

SCHEMA = "page_id long, url string, html string, chunk string"


def archived(spark, rows, smallest=0):
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return warc.read(warc.write(warc.records(pages, smallest, 7), new_scratch_dir(spark, "warc-test")), 7)


def expected(rows, smallest=0):
    found, kept = [], {}
    for page, _, html, _ in rows:
        data = (html or "").encode()
        kept[data] = max(kept.get(data, -1), -1 if page is None else page)
    used = set()
    for page, _, html, _ in rows:
        data = (html or "").encode()
        head = len(data) < smallest or (-1 if page is None else page) == kept[data] and data not in used
        if head and len(data) >= smallest:
            used.add(data)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        to = None if head or kept[data] < 0 else str(kept[data])
        found.append((None if page is None else str(page), len(data), digest, "response" if head else "revisit", to))
    return sorted(found, key=repr)


@pytest.mark.parametrize("smallest", [0, 5])
def test_archives_hold_each_payload_once(spark, smallest):
    long = "é\r\n\r\nWARC/1.1\r\n" * 30
    rows = [(1, "u", "same text", None), (9, "v\r\nx: y", "same text", "x"), (4, None, "same text", None), (4, None, "same text", None)]
    rows += [(5, "u", None, None), (6, "u", "", None), (None, None, "", None), (7, "u", long, None), (8, "u", long, None)]
    rows += [(None, "u", "no id", None), (None, "u", "no id", None), (10, "u", "exactly 7 or 14"[:14], None), (11, "u", "sevens!", None)]
    chunks = archived(spark, rows, smallest)
    got = [tuple(r) for r in warc.summary(chunks).collect()]
    assert sorted(got, key=repr) == expected(rows, smallest)
    parts = [r for r in chunks.collect() if r.page_id == "8"]
    assert b"".join(r.data for r in sorted(parts, key=lambda r: r.chunk)) == long.encode()
    assert max(len(r.data) for r in parts) == 7
    assert [r.last for r in sorted(parts, key=lambda r: r.chunk)] == [False] * (len(parts) - 1) + [True]


def test_no_pages(spark):
    assert warc.summary(archived(spark, [])).count() == 0


def test_archives_of_other_tools_and_damaged_ones():
    block = b"HTTP/1.1 404 Not Found\r\n\r\nbody"
    plain = b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n" % len(block) + block
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    rows = list(warc._read(warc._Input(pa.BufferReader((info + plain + b"\r\n\r\n")))))
    assert [(r["record_type"], r["data"]) for r in rows] == [("warcinfo", b"abcd"), ("response", b"body")]
    with pytest.raises(ValueError):
        list(warc._read(warc._Input(pa.BufferReader((plain[:-2])))))
    wrong = plain.replace(b"\r\nContent-Length", b"\r\nWARC-Payload-Digest: sha1:AAAA\r\nContent-Length")
    with pytest.raises(ValueError):
        list(warc._read(warc._Input(pa.BufferReader((wrong)))))
