from __future__ import annotations

import base64
import hashlib
import io

import pytest

from tableprep.llm.warc import PAGE_URN, read_archives, read_records, write_archives, write_record

# Pages made up for the test.
PAGES = [
    (1, "http://a.example/é\r\nX: 1", "<p>same</p>"),
    (5, "http://b.example/", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (4, "http://c.example/", None),
    (7, "http://c.example/2", ""),
    (8, "u", "漢字\r\n\r\nWARC/1.1\r\n" * 20000),
    (9, "u", "tiny"),
    (9, "u", "tiny"),
    (None, "u", "<p>same</p>"),
]


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame([(*p, "own") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    files = write_archives(pages, str(tmp_path / "warc"), min_revisit_bytes=least, max_file_bytes=1000)
    got = read_archives(files)
    rows = {(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got.collect()}
    want = set()
    for page, _, html in PAGES:
        data = (html or "").encode()
        first = max(p for p, _, h in PAGES if (h or "") == (html or "") and p is not None)
        revisit = len(data) >= least and page != first
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        urn = None if page is None else f"{PAGE_URN}{page}"
        want.add((urn, len(data), digest, "revisit" if revisit else "response", f"{PAGE_URN}{first}" if revisit else None))
    assert rows == want and got.count() == len(PAGES)
    big = got.where(f"record_id = '{PAGE_URN}8'").first()
    assert big.payload.decode() == PAGES[5][2]
    assert got.where(f"record_id = '{PAGE_URN}1'").first().target_uri.startswith("http://a.example/%C3%A9%0D%0AX")


def test_empty_table_gives_no_files(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    files = write_archives(none, str(tmp_path / "warc"))
    assert files.count() == 0 and read_archives(files).count() == 0


def test_damage_is_noticed():
    good = write_record([("WARC-Type", "resource"), ("WARC-Record-ID", "<urn:x:1>")], b"abc" * 9)
    assert [r.block for r in read_records(io.BytesIO(good * 3))] == [b"abc" * 9] * 3
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(good + good[:-9])))
    wrong = write_record([("WARC-Block-Digest", "sha1:AAAA")], b"abc")
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(wrong)))
