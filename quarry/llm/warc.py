"""WARC archives with an index: write pages as records, read any selection back.

Writing gives an index first of all: one row per record with its file, byte offset, length, URL
and payload digest. Reading starts from index rows, never from whole archives: the selected
records are sorted by place, neighbouring byte ranges are joined into one read, and each record
is taken apart and checked against its digest.

Records are gzip members of their own, so any of them can be read alone. A page whose payload
was already archived becomes a ``revisit`` of the record that holds it and stores no payload.
Each task writes files under names of its own and only files of finished tasks are indexed, so a
task that is run again leaves no trace in the result.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shared_files import locate
from quarry.llm.storage import new_folder, stored
from quarry.tables import load

MAX_FILE_BYTES = 1 << 30
#: A read covers at most this much, and skips at most GAP_BYTES of unwanted records.
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
#: Records of one file are dealt to tasks in stretches of this many bytes.
STRETCH_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("file string, offset bigint, length bigint, page_id string, url string, digest string, "
         "record_type string")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32: 40 bits at a time, read as a number and written with 32 digits."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(page_id: str | None, url: str | None, body: bytes | None, n_bytes: int, digest: str,
            refers_to: str | None, date: str) -> bytes:
    """One uncompressed record; ``body`` is None for a revisit."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {n_bytes}\r\n\r\n").encode() + (body or b"")
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if body is None else 'response'}",
              f"WARC-Record-ID: <urn:x-page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        fields.append(f"WARC-Target-URI: {safe}")
    if body is None:
        fields += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    fields += [f"WARC-Payload-Digest: sha1:{digest}",
               "Content-Type: application/http;msgtype=response", f"Content-Length: {len(http)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + http + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   body_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Archive every page under ``folder`` and return the stored index.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the smallest id holds
    the payload and the others revisit it. A NULL body is an empty payload, a NULL URL leaves
    the record's URI out. Rows that repeat the smallest id hold their payload too.
    """
    body = F.coalesce(F.col(body_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        body.alias("body"), F.octet_length(body).cast("bigint").alias("n_bytes"),
                        payload_digest(body).alias("digest"))
    first = (rows.where(F.col("n_bytes") >= min_revisit_bytes)
             .groupBy("digest").agg(F.min("page_id").alias("first_id")))
    held = F.col("first_id").isNull() | F.col("page_id").eqNullSafe(F.col("first_id"))
    ready = rows.join(first, "digest", "left").select(
        F.col("page_id").cast("string"), "url", F.when(held, F.col("body")).alias("body"),
        "n_bytes", "digest", F.when(~held, F.col("first_id")).cast("string").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = locate(folder)
        files.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                index = []
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    page_id, url, text, n_bytes, digest, refers_to = row
                    if out is None or at >= MAX_FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    payload = None if refers_to is not None else text.encode()
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    record = packer.compress(_record(page_id, url, payload, n_bytes, digest,
                                                     refers_to, date)) + packer.flush()
                    out.write(record)
                    index.append((name, at, len(record), page_id, url, digest,
                                  "response" if refers_to is None else "revisit"))
                    at += len(record)
                if index:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64() if k in (1, 2) else pa.string())
                         for k, c in enumerate(zip(*index, strict=True))],
                        names=[c.split()[0] for c in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    return stored(ready.mapInArrow(write, INDEX), "warc-index")


def _parse(member: bytes) -> tuple[str, int, str, str | None]:
    """(record type, payload bytes, digest, page referred to) of one record, checked."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    n_bytes = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        return "revisit", n_bytes, digest, fields["WARC-Refers-To"][len("<urn:x-page:"):-1]
    found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if len(payload) != n_bytes or found != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return "response", n_bytes, digest, None


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records from the archives in ``folder``.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to) with ids as text.
    Filter the index first to read a selection. Payloads are checked against their digests.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = locate(folder)
        opened, name = None, None
        for batch in batches:
            out, rows = [], list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            lo = 0
            while lo < len(rows):
                file, start, length, _ = rows[lo]
                hi, end = lo + 1, start + length
                while (hi < len(rows) and rows[hi][0] == file and rows[hi][1] <= end + GAP_BYTES
                       and rows[hi][1] + rows[hi][2] <= start + READ_BYTES):
                    end = max(end, rows[hi][1] + rows[hi][2])
                    hi += 1
                if file != name:
                    opened, name = files.open_input_file(f"{root}/{file}"), file
                data = opened.read_at(end - start, start)
                for _, offset, size, page_id in rows[lo:hi]:
                    kind, n, digest, to = _parse(data[offset - start:offset - start + size])
                    out.append((page_id, n, digest, kind, to))
                lo = hi
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if k == 1 else pa.string())
                     for k, c in enumerate(zip(*out, strict=True))],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type",
                           "refers_to"])

    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    # Index rows are tiny next to the records they stand for, so the number of tasks follows the
    # bytes to read and not the size of the index.
    n_bytes = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, n_bytes // STRETCH_BYTES)
    return (index.repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset")
            .select("file", "offset", "length", "page_id")
            .mapInArrow(read, "page_id string, payload_bytes bigint, payload_digest string, "
                              "record_type string, refers_to string"))


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read every record back and describe what the archives hold."""
    pages = load(spark, data_dir, "pages")
    folder = new_folder(spark, "warc")
    found = read_records(write_archives(pages, folder), folder)
    kind = pages.schema["page_id"].dataType
    return found.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
