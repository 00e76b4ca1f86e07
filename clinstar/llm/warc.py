"""WARC archives: a sequential reader, and the writer that makes archives of pages.

The reader walks through an archive record by record.  Each record is a gzip
member of its own; it is inflated piece by piece, its block is framed by
Content-Length, and the digest of its payload is verified on the way, so
memory holds one piece of input and, if asked for, one payload.  Archives
are spread over the tasks.

The writer stores each distinct payload once: of equal payloads one page gets
a ``response`` record and the others a ``revisit`` record that refers to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm import files
from clinstar.session import scratch_path
from clinstar.sources.scratch import stored

_PIECE = 1 << 20
_HEADER_LIMIT = 1 << 20
_ARCHIVE_BYTES = 1 << 30
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("path string, record_id string, record_type string, target_uri string, "
                 "refers_to string, payload_bytes long, payload_digest string, "
                 "verified boolean, payload binary")


class _Members:
    """The inflated bytes of a gzip file, one member at a time."""

    def __init__(self, stream):
        self.stream, self.raw = stream, b""

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the file."""
        self.raw = self.raw or self.stream.read(_PIECE)
        self.inflate, self.ready = zlib.decompressobj(wbits=31), b""
        return bool(self.raw)

    def more(self) -> bool:
        """Inflate another piece of the member; False once it has ended."""
        if self.inflate.eof:
            return False
        self.raw = self.raw or self.stream.read(_PIECE)
        if not self.raw:
            raise EOFError("the archive ends inside a record")
        self.ready += self.inflate.decompress(self.raw, _PIECE)
        self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while mark not in self.ready:
            if len(self.ready) > _HEADER_LIMIT or not self.more():
                raise ValueError("a record header without an end")
        head, _, self.ready = self.ready.partition(mark)
        return head

    def take(self, count: int) -> Iterator[bytes]:
        """The next ``count`` bytes in pieces."""
        while count:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            piece, self.ready = self.ready[:count], self.ready[count:]
            count -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def read_records(stream, keep_payload: bool = True) -> Iterator[dict]:
    """The records of one open archive, in order."""
    members = _Members(stream)
    while members.next_member():
        fields = _fields(members.until(b"\r\n\r\n"))
        rest, kind = int(fields["content-length"]), fields.get("warc-type")
        sha1, size, kept, http = hashlib.sha1(), 0, [], {}
        if fields.get("content-type", "").startswith("application/http") and rest:
            head = b""
            block = members.take(rest)
            for piece in block:
                head += piece
                if b"\r\n\r\n" in head:
                    break
            head, _, start = head.partition(b"\r\n\r\n")
            http = _fields(head)
            pieces = (p for part in ([start], block) for p in part)
        else:
            pieces = members.take(rest)
        for piece in pieces:
            sha1.update(piece)
            size += len(piece)
            if keep_payload:
                kept.append(piece)
        ending = b"".join(members.take(4))
        while not members.ready and members.more():
            pass  # the checksum of the member may be all that is left
        if ending != b"\r\n\r\n" or members.ready:
            raise ValueError("a record is longer than its Content-Length")
        named = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        revisit = kind == "revisit"
        yield {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
               "target_uri": fields.get("warc-target-uri"),
               "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
               "payload_bytes": int(http.get("content-length", 0)) if revisit else size,
               "payload_digest": named or _digest(sha1),
               "verified": None if revisit or not named else named == _digest(sha1),
               "payload": b"".join(kept) if keep_payload and not revisit else None}


def read_archives(paths: DataFrame, keep_payload: bool = True) -> DataFrame:
    """All records of the archives in column ``path``, with ``RECORD_SCHEMA``.

    ``verified`` says whether the payload has the digest its record names; it
    is null where there is nothing to compare.  A revisit has the size and
    digest of the full payload but no payload.  An archive that breaks off or
    whose lengths don't fit raises an error.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, plain = files.storage(path)
                with system.open_input_stream(plain, compression=None) as stream:
                    rows, held = [], 0
                    for record in read_records(stream, keep_payload):
                        rows.append({"path": path} | record)
                        held += 500 + len(record["payload"] or b"")
                        if held > 8 * _PIECE:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows)

    return paths.select("path").mapInPandas(read, RECORD_SCHEMA)


def _record(page_id, url, html: bytes, sha1: str, original, date: str) -> bytes:
    """One record as a gzip member; ``original`` is the page a revisit refers to."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(html)}\r\n\r\n").encode()
    block = http if original is not None else http + html
    fields = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
              f"WARC-Record-ID: <urn:x-page:{page_id}>", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{sha1}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]+", "%20", url))
    if original is not None:
        fields += [f"WARC-Refers-To: <urn:x-page:{original}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return gzip.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC files; returns (path, records).

    Of equal payloads of at least ``least_bytes`` bytes, the page with the
    largest id is stored in full and the others refer to it; smaller ones are
    all stored.  A null html counts as empty, a null url gives no target.
    Rows with a null id are always stored in full, under the id ``None``.
    ``folder`` must be reachable from all executors and defaults to a new one
    below the shared work folder.
    """
    folder = folder or scratch_path(pages.sparkSession, "warc")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("html")).withColumn("sha1", F.sha1("html"))
    originals = stored(rows.where(F.length("html") >= least_bytes).groupBy("sha1")
                       .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
                       .where("pages > 1").select("sha1", "original"), "repeated-payloads")
    refers = F.when((F.length("html") >= least_bytes) & (F.col("original") != F.col("page_id")),
                    F.col("original"))
    rows = rows.join(originals, "sha1", "left").select(
        F.col("page_id").cast("string"), "url", "html", "sha1",
        refers.cast("string").alias("original"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, path, records, size = None, None, 0, 0
        for batch in batches:
            for page_id, url, body, sha1, original in batch.itertuples(index=False, name=None):
                if out is None:
                    path, records, size = files.new_file(folder, ".warc.gz"), 0, 0
                    out = files.create(path)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                member = _record(page_id, url, body, digest, original, date)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= _ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    return stored(rows.mapInPandas(write, "path string, records long"), "warc-files")
