"""Writing web pages to WARC archives and reading archives back in parallel.

An archive is a row of gzip members, one for each record, so it can be read
from any member on. A reading task gets a byte range. It looks for the bytes
that gzip members begin with, accepts a place if a WARC header can be decoded
there, and owns the records that start in its range, the last of which may
end beyond it. Archives are reached through Arrow's file systems.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billcycle.llm.storage import saved, sent_if_small, work_folder
from billcycle.llm.words import in_slices

#: Payloads of fewer bytes are written again instead of referred to.
LEAST_SHARED = 1000
FILE_BYTES = 1 << 30
RANGE_BYTES = 16 << 20
_MEMBER = b"\x1f\x8b\x08"
_STEP = 1 << 20
#: Characters that would end or blur a header line; they are percent-encoded.
_BREAKS = re.compile(r"[\x00-\x20\x7f]")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = "path string, bytes bigint, records bigint"
RECORDS = (
    "record_id bigint, record_type string, url string, payload binary, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, path string, place bigint"
)


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page (unique `page_id` long, `url`, `html`; more
    columns are ignored) and return the archives: `path`, `bytes`, `records`.

    Of pages with equal payloads of `LEAST_SHARED` bytes or more, the one with
    the largest page_id becomes a response and the others revisits that refer
    to it. A null html is an empty payload; a null url is left out. No pages,
    no archives. Only archives in the result are complete: a task that fails leaves a file
    that nothing refers to, and its next attempt writes another.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    sums = pages.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    sums = saved(sums, "payload-digests")
    last = sums.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = sums.join(last, "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    writer = partial(_write, folder=folder or work_folder(pages.sparkSession, "archives"), date=date)
    return saved(pages.join(sent_if_small(again, "revisits"), "page_id", "left").mapInArrow(writer, ARCHIVES), "archives")


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of `archives` (`path`, `bytes`), one row each: `record_id`,
    `record_type`, `url`, `payload` (null for a revisit), `payload_bytes` and
    `payload_digest` (hexadecimal SHA-1), both of the whole payload also for a
    revisit, `refers_to`, `path` and `place`, its first byte.

    A damaged record or a payload that doesn't have its digest raises an error.
    """
    ranges = archives.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(range_bytes).cast("bigint"))).alias("start")
    )
    ranges = ranges.select("path", "start", (F.col("start") + range_bytes).alias("stop"))
    tasks = max(ranges.count(), 1)
    return ranges.repartitionByRange(tasks, "path", "start").mapInArrow(_read, RECORDS)


def _urn(number: int) -> str:
    return f"<urn:page:{number}>"


def _record(page_id: int, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    payload = html.encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _BREAKS.sub(lambda c: quote(c[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else _urn(refers_to),
        "WARC-Profile": None if refers_to is None else _SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    out, name, size, records = None, "", 0, 0

    def closed() -> pa.RecordBatch:
        out.close()
        return pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "bytes": size, "records": records}])

    for batch in in_slices(batches, "html"):
        for row in batch.to_pylist():
            if out is None:
                name, size, records = f"{uuid4().hex}.warc.gz", 0, 0
                store.create_dir(root)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            data = _record(row["page_id"], row["url"], row["html"], row["refers_to"], date)
            out.write(data)
            size, records = size + len(data), records + 1
            if size >= FILE_BYTES:
                yield closed()
                out = None
    if out is not None:
        yield closed()


class _Range:
    """Bytes of a file from `start` on, read further as they are needed."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        self.file, self.start, self.size = file, start, file.size()
        self.data = bytearray(file.read_at(min(stop + len(_MEMBER) - 1, self.size) - start, start))

    def upto(self, end: int) -> bool:
        """Have the bytes before `end` ready, counted from `start`; False if the file ends before."""
        if end > len(self.data) and self.start + len(self.data) < self.size:
            self.data += self.file.read_at(max(end - len(self.data), _STEP), self.start + len(self.data))
        return end <= len(self.data)


def _member(part: _Range, at: int) -> tuple[bytes, int] | None:
    """The record of the member at `at` and where it ends; None if none begins there."""
    unpack, parts, out = zlib.decompressobj(wbits=31), [], b""
    begin, step = at, 512
    while not unpack.eof:
        more = part.upto(at + step)
        piece = bytes(part.data[at : at + step])
        try:
            parts.append(unpack.decompress(piece))
        except zlib.error as e:
            if out.startswith(b"WARC/"):
                raise ValueError(f"damaged record at byte {part.start + begin}: {e}") from e
            return None
        if len(out) < 5:
            out = b"".join(parts)[:5]
            if out != b"WARC/"[: len(out)]:
                return None
        at += len(piece) - len(unpack.unused_data)
        if not more and not unpack.eof:
            if out != b"WARC/":
                return None
            raise ValueError(f"the archive ends within the record at byte {part.start + begin}")
        step = min(8 * step, _STEP)
    return b"".join(parts), at


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def _number(urn: str | None) -> int | None:
    return None if urn is None else int(urn.strip("<>").rpartition(":")[2])


def _parsed(record: bytes, path: str, place: int) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(warc["warc-payload-digest"].partition(":")[2]).hex()
    revisit = warc["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{path}, byte {place}: the payload doesn't have its digest")
    return {
        "record_id": _number(warc["warc-record-id"]),
        "record_type": warc["warc-type"],
        "url": warc.get("warc-target-uri"),
        "payload": None if revisit else payload,
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": digest,
        "refers_to": _number(warc.get("warc-refers-to")),
        "path": path,
        "place": place,
    }


_SCHEMA = pa.schema(
    [(n, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k]) for n, k in (x.split() for x in RECORDS.split(", "))]
)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for b in batches for r in b.to_pylist()):
        store, path = fs.FileSystem.from_uri(row["path"])
        with store.open_input_file(path) as file:
            part = _Range(file, row["start"], min(row["stop"], file.size()))
            at, most, rows, size = 0, row["stop"] - row["start"], [], 0
            while 0 <= (at := part.data.find(_MEMBER, at)) < most:
                found = _member(part, at)
                if found is None:
                    at += 1
                    continue
                rows.append(_parsed(found[0], row["path"], row["start"] + at))
                at, size = found[1], size + len(found[0])
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
