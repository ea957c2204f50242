import base64
import gzip
import hashlib
import os

import pytest

from cabstat.llm.warc import archived_pages, parse_record, read_archives, record_bytes, write_archives

PAGES = "page_id long, url string, html string, file string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, scratch):
    htmls = ["<p>é\r\n\r\n</p>", "same", "same", None, "", "x" * 300_000, "WARC/1.1\r\n\r\n"] + ["hot"] * 100
    pages = spark.createDataFrame([(i, f"http://a/{i} b\nc" if i else None, h, "") for i, h in enumerate(htmls)] + [(None, "u", "same", "")], PAGES)
    first = {}
    for i, h in enumerate(htmls):
        first.setdefault(h or "", i)
    expected = {
        (i, len((h or "").encode()), digest(h), "response" if first[h or ""] == i else "revisit", None if first[h or ""] == i else first[h or ""])
        for i, h in enumerate(htmls)
    }
    assert {tuple(r) for r in archived_pages(pages.repartition(4), f"{scratch}/a").collect()} == expected
    index = write_archives(pages.repartition(2), f"file://{scratch}/b", min_revisit_bytes=4)
    some = read_archives(index.where("page_id in (0, 2, 5, 50)"), f"file://{scratch}/b").collect()
    assert {(r.page_id, r.payload, r.record_type, r.refers_to) for r in some} == {
        (0, htmls[0], "response", None), (2, None, "revisit", 1), (5, htmls[5], "response", None), (50, "hot", "response", None)
    }
    records = b"".join(gzip.open(f"{scratch}/b/{f}").read() for f in os.listdir(f"{scratch}/b") if f.endswith("gz"))
    assert records.count(b"WARC-Record-ID") == len(htmls)
    assert archived_pages(pages.limit(0), f"{scratch}/c").count() == 0


def test_damage_is_noticed():
    record = record_bytes(1, "http://a", b"text", digest("text"), None)
    assert parse_record(record)[-1] == "text"
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"text\r", b"tent\r"))


def test_a_page_captured_twice_keeps_its_own_text(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "same", ""), (5, "u", "same", ""), (5, "u", "own", ""), (5, "u", "own", "")], PAGES)
    index = write_archives(pages, f"file://{scratch}/a")
    found = sorted((r.page_id, r.record_type, r.payload or "") for r in read_archives(index, f"file://{scratch}/a").collect())
    assert found == [(1, "response", "same"), (5, "response", "own"), (5, "response", "own"), (5, "revisit", "")]
