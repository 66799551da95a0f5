from __future__ import annotations

import gzip
import json

from pyarrow import fs

from linewise.llm import warc
from tests.llm.conftest import ODD, prose, sha

HTML = [*ODD, prose(1, 90), prose(1, 90), "small", "small", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 9, prose(1, 90)]


def test_pages_survive_archiving(spark, stored):
    pages = spark.createDataFrame([(i, f"http://x.org/{i} é\r\n", h) for i, h in enumerate(HTML)], "page_id long, url string, html string")
    got = {r[0]: tuple(r[1:]) for r in warc.archive_pages(spark, stored(pages=pages)).collect()}
    for i, html in enumerate(HTML):
        raw = (html or "").encode()
        first = HTML.index(html)
        revisit = len(raw) >= 100 and first < i
        assert got[i] == (len(raw), sha(raw), "revisit" if revisit else "response", first if revisit else None)


def test_missing_and_repeated_ids(spark, stored):
    html = prose(1, 90)
    rows = [(None, None, html), (None, None, None), (2, "u", html), (2, "u", html), (5, "u", html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in warc.archive_pages(spark, stored(pages=pages)).collect())
    assert got == [(0, "response", None)] * 2 + [(2, "response", None)] * 2 + [(5, "revisit", 2)]


def test_no_pages(spark, stored):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(spark, stored(pages=pages)).count() == 0


def test_every_record_becomes_a_member_that_its_index_finds(tmp_path):
    records = [warc.record(i, None, b"p" * i * 3_000_000, "d", None) for i in range(3)]
    (tmp_path / "bulk.gz").write_bytes(gzip.compress(records[0]) + gzip.compress(records[1] + records[2]))
    target = str(tmp_path / "out.warc.gz")
    warc.normalise_file(fs.LocalFileSystem(), str(tmp_path / "bulk.gz"), target)
    data = open(target, "rb").read()
    index = [json.loads(line) for line in open(f"{target}.idx")]
    parsed = [warc.parse_record(data[x["offset"] : x["offset"] + x["length"]]) for x in index]
    assert [(p[0], len(p[-1])) for p in parsed] == [(0, 0), (1, 3_000_000), (2, 6_000_000)]
    assert sum(x["length"] for x in index) == len(data)
