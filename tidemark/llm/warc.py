"""Write web pages as WARC archives and read such archives back.

An archive is a file of gzip members, one for each record.  The reader goes
through a file once, in pieces of bounded size: it inflates a member, frames
the record by its content length and checks the digests, so that neither a
file nor its unpacked content is ever held whole.

Pages that repeat the payload of an earlier page become revisit records, which
hold the HTTP header alone and refer to the page that has the payload.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import materialize
from tidemark.session import scratch_path

PIECE = 1 << 20
#: Payloads shorter than this are always stored.
LEAST_REVISIT = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2024-01-01T00:00:00Z"


@dataclass
class Record:
    """One record: its header fields by lower-case name, and its block."""

    fields: dict[str, str]
    block: bytes


class ArchiveError(ValueError):
    """An archive that is cut off, wrongly framed or does not match its digests."""


def record_bytes(kind: str, record_id: str, block: bytes, fields: dict[str, str]) -> bytes:
    """A record as one gzip member."""
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": DATE, **fields,
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    deflate = zlib.compressobj(3, zlib.DEFLATED, 31)
    return (deflate.compress(f"WARC/1.1\r\n{lines}\r\n".encode()) + deflate.compress(block)
            + deflate.compress(b"\r\n\r\n") + deflate.flush())


def _members(file: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The unpacked pieces of each gzip member in turn.  Each must be used up before the next."""
    data = file.read(PIECE)
    while data:
        inflate = zlib.decompressobj(31)

        def pieces() -> Iterator[bytes]:
            nonlocal data
            while not inflate.eof:
                data = data or file.read(PIECE)
                at_end = not data
                piece = inflate.decompress(data, PIECE)
                if at_end and not piece and not inflate.eof:
                    raise ArchiveError("the archive ends within a record")
                data = inflate.unconsumed_tail or inflate.unused_data
                yield piece

        yield pieces()
        data = data or file.read(PIECE)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive in their order, each checked against its length and block digest."""
    for member in _members(file):
        buffer = bytearray()
        for piece in member:
            buffer += piece
            end = buffer.find(b"\r\n\r\n")
            if end >= 0:
                break
        else:
            raise ArchiveError("a record has no end of its header")
        first, *lines = bytes(buffer[:end]).decode().split("\r\n")
        if not first.startswith("WARC/"):
            raise ArchiveError(f"a record starts with {first[:20]!r}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        length = int(fields["content-length"])
        del buffer[:end + 4]
        for piece in member:
            buffer += piece
            if len(buffer) > length + 4:
                break
        if len(buffer) != length + 4 or buffer[length:] != b"\r\n\r\n":
            raise ArchiveError(f"a record does not hold the {length} bytes it announces")
        block = bytes(buffer[:length])
        digest = fields.get("warc-block-digest", "")
        if digest and digest != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ArchiveError("a record does not match its block digest")
        yield Record(fields, block)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(uri if re.match(r"[a-z][a-z0-9+.-]+://?", uri) else f"file://{uri}")


def page_digests(pages: DataFrame) -> DataFrame:
    """Payloads worth a revisit: ``digest``, and the smallest ``page_id`` that has each one."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    return (pages.where(F.octet_length(payload) >= LEAST_REVISIT)
            .groupBy(F.sha2(payload, 256).alias("digest"))
            .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); return the archives' paths.

    Every task writes one archive under a name of its own, so a task that is
    repeated after a loss leaves at most a file that no path refers to.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("html"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"))
    rows = rows.join(page_digests(pages), "digest", "left").select("page_id", "url", "html", "digest", "first_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = open_folder(folder)
        store.create_dir(top, recursive=True)
        name = f"{top}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.gz"
        written = 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for page, url, html, digest, first in zip(*batch.columns, strict=True):
                    page, first, body = page.as_py(), first.as_py(), html.as_py().encode()
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n".encode()
                    fields = {"WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url.as_py()),
                              "Content-Type": "application/http; msgtype=response",
                              "WARC-Payload-Digest": f"sha256:{digest.as_py()}"}
                    again = first is not None and first != page
                    if again:
                        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{first}>"}
                    out.write(record_bytes("revisit" if again else "response", f"<urn:page:{'' if page is None else page}>",
                                           http if again else http + body, fields))
                    written += 1
        if written:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([written], pa.int64())], ["path", "records"])
        else:
            store.delete_file(name)

    return materialize(rows.mapInArrow(run, "path string, records long"))


def read_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Read the page records of archives: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.  ``folder`` names the store that holds the ``path`` of each row.

    The payload of a response is hashed anew and must match its digest.
    """
    number = re.compile(r"<urn:page:(-?\d*)>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(path, compression=None) as file:
                    for record in read_records(file):
                        f = record.fields
                        head, _, payload = record.block.partition(b"\r\n\r\n")
                        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
                        digest = f["warc-payload-digest"].removeprefix("sha256:")
                        if f["warc-type"] == "response" and (
                                size != len(payload) or digest != hashlib.sha256(payload).hexdigest()):
                            raise ArchiveError(f"{path}: the payload of {f['warc-record-id']} does not match its digest")
                        refers = number.fullmatch(f.get("warc-refers-to", ""))
                        page = number.fullmatch(f["warc-record-id"])[1]
                        rows.append((int(page) if page else None, f["warc-target-uri"], size, digest,
                                     f["warc-type"], int(refers[1]) if refers else None))
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    files = paths.select("path").repartition(paths.sparkSession.sparkContext.defaultParallelism)
    return files.mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, "
                                 "record_type string, refers_to long")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared checkpoint folder and read all records back.

    A null text is an empty payload and a null address an empty one.  Rows that
    repeat an id, or have none, give a record each.  Other columns are not stored.
    """
    folder = scratch_path(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder)
