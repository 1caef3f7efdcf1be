"""Archives: exact round trips, the index, and reading a selection."""

import base64
import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from quarry.llm import warc
from quarry.llm.storage import new_folder

PAGES = [(5, "http://a/5", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://a/ 9\r\nX: 1", None),
         (3, "http://a/3", ""), (4, "http://a/4", "é日本\r\n\r\nWARC/1.1\r\n"), (7, "u", "x" * 300_000),
         (8, "u", "x" * 300_000), (None, "u", "no id")]


def _pages(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def _digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark):
    folder = new_folder(spark, "warc-test")
    index = warc.write_archives(_pages(spark), folder)
    found = {r[0]: tuple(r)[1:] for r in warc.read_records(index, folder).collect()}
    first = {"<p>same</p>": 2, "": 3, "x" * 300_000: 7}
    for page_id, _, html in PAGES:
        to = first.get(html or "")
        to = None if to in (None, page_id) else str(to)
        want = (len((html or "").encode()), _digest(html), "revisit" if to else "response", to)
        assert found[None if page_id is None else str(page_id)] == want
    assert len(found) == len(PAGES)


def test_files_are_plain_gzip_and_hold_the_payloads(spark):
    folder = new_folder(spark, "warc-test")
    index = warc.write_archives(_pages(spark), folder)
    path = Path(folder.removeprefix("file:"))
    raw = b"".join(gzip.decompress(p.read_bytes()) for p in path.glob("*.warc.gz"))
    assert raw.count(b"WARC-Record-ID: ") == len(PAGES)
    assert "é日本\r\n\r\nWARC/1.1\r\n".encode() in raw and raw.count(b"<p>same</p>") == 1
    some = index.where(F.col("page_id").isin("4", "8"))
    assert {r["page_id"] for r in warc.read_records(some, folder).collect()} == {"4", "8"}


def test_small_payloads_can_be_kept_apart(spark):
    folder = new_folder(spark, "warc-test")
    index = warc.write_archives(_pages(spark), folder, min_revisit_bytes=100)
    revisits = index.where("record_type = 'revisit'").collect()
    assert [r["page_id"] for r in revisits] == ["8"]


def test_empty_table(spark):
    folder = new_folder(spark, "warc-test")
    index = warc.write_archives(_pages(spark, []), folder)
    assert warc.read_records(index, folder).count() == 0
