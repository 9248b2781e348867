"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives.

An ARC file begins with a version block whose second line names the version.
Every record has one header line, with 5 fields in version 1 and 10 in version
2, the last of which declares the length of what follows. The converter keeps
the stored response as it is and makes up what WARC asks for besides: a record
id from the capture's address, date and place, an ISO timestamp, a record type
and digests. Of captures with equal payloads of some size the latest stays a
response; the others become revisits of it that keep only the HTTP header.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPTURES = ("path string, place long, uri string, address string, date string, mime string, "
            "head binary, payload binary, digest string, record_id string")
RECORDS = "record_type string, uri string, record_id string, refers_to string, digest string, head binary, payload binary"
_GZIP, _CHUNK = b"\x1f\x8b\x08", 1 << 16
# Address, IP address, date, media type with any further fields, and length.
_FIELDS = rb"([^\n]+?) ((?:\d+\.){3}\d+|[0-9A-Fa-f]*:[0-9A-Fa-f:.]*|-) (\d{4,14}) ([^\n]*) (\d+)\r?\n"
_HEADER, _NEXT_HEADER, _LINE_ENDS = re.compile(_FIELDS), re.compile(rb"(?<=\n)" + _FIELDS), re.compile(rb"[\r\n]*")
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


def _iso(date: str) -> str:
    """An ARC date of up to 14 digits as an ISO timestamp; missing parts are the earliest."""
    d = (re.sub(r"\D", "", date) + "00010101000000"[min(14, len(date)):])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def unpacked(content: bytes) -> bytes:
    """The content, decompressed if it is gzip; of damaged members as much as can be read."""
    if not content.startswith(_GZIP):
        return content
    out, at = [], 0
    while at >= 0:
        member, start = zlib.decompressobj(31), at
        try:
            while at < len(content) and not member.eof:
                out.append(member.decompress(content[at:at + _CHUNK]))
                at = min(len(content), at + _CHUNK)
            at = content.find(_GZIP, at - len(member.unused_data))
        except zlib.error:
            at = content.find(_GZIP, start + 1)
    return b"".join(out)


def arc_parts(content: bytes) -> Iterator[tuple[int, list[str] | None, bytes]]:
    """``(place, header fields, body)`` of all records, and of damaged stretches with None for the fields.

    After a damaged header line or length, reading goes on at the next header
    line. A last record that is cut short keeps the body it has.
    """
    at = 0
    while at < len(content):
        header, after = _HEADER.match(content, at), None
        if header:
            stop = header.end() + int(header[5])
            after = _LINE_ENDS.match(content, stop).end()
            if after < len(content) and not _HEADER.match(content, after) or stop > len(content):
                # Either the next header is damaged or this length is.
                found = _NEXT_HEADER.search(content, header.end())
                if found and found.start() < stop or stop < len(content) and content[stop] not in b"\r\n":
                    header = None
        if header:
            uri, address, date, more, size = (g.decode("utf-8", "replace") for g in header.groups())
            yield at, [uri, address, date, *more.split(" "), size], content[header.end():stop]
            at = after
        else:
            found = _NEXT_HEADER.search(content, at + 1)
            end = found.start() if found else len(content)
            yield at, None, content[at:end]
            at = end


def arc_records(content: bytes) -> Iterator[tuple[int, list[str], bytes]]:
    """``(place, header fields, body)`` of the intact records without version blocks; an empty file has none."""
    return (p for p in arc_parts(content) if p[1] and not p[1][0].startswith("filedesc:"))


def damaged_stretches(archives: DataFrame) -> DataFrame:
    """``path, place, length`` of what ``read_arc`` cannot read in ``archives``, counted in decompressed bytes."""
    def parse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                bad = [(at, len(body)) for at, fields, body in arc_parts(unpacked(content.as_py() or b"")) if not fields]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(bad), pa.string()), *(pa.array([b[i] for b in bad], pa.int64()) for i in (0, 1))],
                    names=["path", "place", "length"])

    return archives.select("path", "content").mapInArrow(parse, "path string, place long, length long")


def read_arc(archives: DataFrame) -> DataFrame:
    """The captures in ``archives`` (``path, content``, as Spark's binaryFile source gives them), plain or gzip.

    Damaged stretches are left out; ``damaged_stretches`` lists them.
    """
    def parse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for place, (uri, address, date, mime, *_), body in arc_records(unpacked(content.as_py() or b"")):
                    head, split, payload = body.partition(b"\r\n\r\n")
                    if not body.startswith(b"HTTP/"):
                        head, split, payload = b"", b"", body
                    digest = hashlib.sha1(payload).digest()
                    name = uuid.uuid5(_NAMESPACE, f"{uri} {date} {place} {digest.hex()}")
                    rows.append((path, place, uri, address, _iso(date), mime, head + split, payload,
                                 base64.b32encode(digest).decode(), f"<urn:uuid:{name}>"))
                for at in range(0, len(rows), 200):
                    kinds = (pa.string(), pa.int64(), *[pa.string()] * 4, pa.binary(), pa.binary(), pa.string(), pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows[at:at + 200]), kinds)],
                        names=[c.split()[0] for c in CAPTURES.split(", ")])

    return archives.select("path", "content").mapInArrow(parse, CAPTURES)


def to_warc(captures: DataFrame, path: str, revisit_from: int = 1000, per_file: int = 2000) -> None:
    """Write ``captures`` as gzip-compressed WARC files of at most ``per_file`` records into the folder ``path``.

    Captures of one payload are compared by date, then by record id. Payloads
    of fewer than ``revisit_from`` bytes are always stored as responses.
    """
    latest = (captures.where(F.octet_length("payload") >= revisit_from).groupBy("digest")
              .agg(F.max(F.struct("date", "record_id")).alias("latest"), F.count("*").alias("n")).where("n > 1")
              .select("digest", F.col("latest.record_id").alias("original")))
    known = captures.join(latest, "digest", "left")
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("record_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Target-URI", F.col("uri")), line("WARC-Date", F.col("date")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-IP-Address", F.col("address")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.col("original")), F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # A record ends with two line ends; the writer adds the second.
    record = F.concat(header.cast("binary"), block, F.lit("\r\n").cast("binary")).cast("string")
    (known.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", per_file).text(path))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and block of every record; blocks go by their declared length."""
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {n.strip().lower(): v.strip() for n, _, v in (line.partition(":") for line in lines[1:])}
        size = int(fields["content-length"])
        yield fields, content[end + 4:end + 4 + size]
        at = end + 8 + size


def read_warc(archives: DataFrame) -> DataFrame:
    """The records of gzip-compressed WARC ``archives`` (``path, content``)."""
    def parse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for content in batch["content"]:
                rows = []
                for fields, block in warc_records(gzip.decompress(content.as_py())):
                    head, split, payload = block.partition(b"\r\n\r\n")
                    if not block.startswith(b"HTTP/"):
                        head, split, payload = b"", b"", block
                    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    rows.append((fields["warc-type"], fields["warc-target-uri"], fields["warc-record-id"],
                                 fields.get("warc-refers-to"), digest, head + split, payload))
                kinds = (*[pa.string()] * 5, pa.binary(), pa.binary())
                for at in range(0, len(rows), 200):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[at:at + 200]), kinds)],
                                                     names=[c.split()[0] for c in RECORDS.split(", ")])

    return archives.select("path", "content").mapInArrow(parse, RECORDS)
