"""Web archives (WARC): writing pages with an index, and reading records by the index.

Each task writes one archive, every record compressed on its own, and returns
where each record lies. Readers start from this index: they choose records by
it, sort them by place and read neighbours in one request. The archives lie in
a folder that all executors reach, named by any address that PyArrow knows.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import saved
from ledgerloom.operators.lookup import skewed_lookup

# Shorter payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 100
# Records this close are read in one request, which stays below the larger size.
MAX_GAP = 64 << 10
MAX_READ = 8 << 20
# About as much of the archives as one task reads.
SEGMENT = 16 << 20

INDEX = ("page_id long, url string, record_type string, payload_digest string, "
         "archive string, offset long, length long")
RECORDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
_NAME = "urn:x-page:"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit has only the HTTP header, which still tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_NAME}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        header["WARC-Target-URI"] = "".join(c if c.isprintable() and c != " " else quote(c) for c in url)
    if refers_to is not None:
        header["WARC-Refers-To"] = f"<{_NAME}{refers_to}>"
        header["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(header["Content-Length"])].partition(b"\r\n\r\n")
    page, other = (header.get(k, "").strip("<>").removeprefix(_NAME) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = header["WARC-Type"] == "revisit"
    length = next(line.split(b": ")[1] for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))
    return {
        "page_id": int(page) if page else None, "url": header.get("WARC-Target-URI"), "record_type": header["WARC-Type"],
        "payload_digest": header["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload_bytes": int(length) if revisit else len(payload),
        "refers_to": int(other) if other else None, "payload": None if revisit else payload,
    }


def _rows(rows: list[dict], like: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema(like))


_INDEX_TYPES = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_digest": pa.string(),
                "archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_RECORD_TYPES = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_digest": pa.string(),
                 "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}


def find_revisits(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """Pages whose payload a page with a smaller id has: ``page_id``, ``digest``, ``refers_to``."""
    digests = (pages.select(F.col(page_id).alias("page_id"), F.coalesce(html, F.lit("")).cast("binary").alias("payload"))
               .filter((F.octet_length("payload") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull())
               .select("page_id", F.sha2("payload", 256).alias("digest")))
    digests = saved(digests)
    first = saved(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")))
    return (skewed_lookup(digests, first, ["digest"]).filter("page_id > refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write one record per page below ``folder`` and return the index of all records.

    Of equal payloads of at least 100 bytes that of the smallest page id is
    stored, the others refer to it. Null payloads count as empty. A repeated row
    is a record of its own. A task that runs again writes a new archive; the
    index names only those of successful tasks.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    rows = rows.join(find_revisits(pages, page_id, html), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as archive:
            for batch in batches:
                index = []
                for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                    page, address, text, digest, refers_to = row
                    record = gzip.compress(_record(page, address, text.encode(), digest, refers_to, date), 4, mtime=0)
                    archive.write(record)
                    index.append({"page_id": page, "url": address, "record_type": "response" if refers_to is None else "revisit",
                                  "payload_digest": digest, "archive": name, "offset": offset, "length": len(record)})
                    offset += len(record)
                yield _rows(index, _INDEX_TYPES)

    return saved(rows.mapInArrow(write, INDEX))


def _ranges(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted records (archive, offset, length) to ranges that are read at once."""
    archive, start, end, inside = "", 0, 0, []
    for name, offset, length in places:
        if inside and (name != archive or offset - end > MAX_GAP or offset + length - start > MAX_READ):
            yield archive, start, end, inside
            inside = []
        if not inside:
            archive, start = name, offset
        end = offset + length
        inside.append((offset - start, length))
    if inside:
        yield archive, start, end, inside


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, with digest and length taken from the payload itself."""
    total = index.agg(F.sum("length")).first()[0] or 0
    places = (index.select("archive", "offset", "length")
              .repartition(1 + total // SEGMENT, "archive", F.floor(F.col("offset") / SEGMENT))
              .sortWithinPartitions("archive", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for archive, start, end, inside in _ranges(rows):
            with store.open_input_file(f"{path}/{archive}") as file:
                data = memoryview(file.read_at(end - start, start))
            yield _rows([_parsed(gzip.decompress(data[a:a + n])) for a, n in inside], _RECORD_TYPES)

    return places.mapInArrow(read, RECORDS)
