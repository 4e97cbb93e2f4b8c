"""Converts legacy ARC web archives to WARC, and reads WARC archives.

An ARC file begins with a version block whose first line names the file and
whose second line gives the version; it decides which fields the header line
of each record has.  Every header line ends with the declared length of the
record, which is taken as it is, so content may hold anything.  From this the
converter makes what WARC records need: an identifier, a timestamp, a type,
a media type and digests.

Records with equal payloads are stored once: the first of them is a response,
the others are revisits that name it.  Spark's own readers and writers handle
the files, so archives can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow.operators.skew import lookup_join

# Fields of a header line by version, the length last.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "content_type", "length"],
    "2": ["url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"],
}
MIN_REVISIT_BYTES = 0
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
FILE_RECORDS = 1000
RECORD_END = b"\r\n\r\n"
RECORD = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("date", pa.string()), ("ip", pa.string()),
                    ("http", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string())])
RECORD_TYPE = ("record_id string, uri string, date string, ip string, http binary, payload binary, "
               "payload_bytes long, payload_digest string")


def digest(content: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of an ARC file, without the
    version block.  A gzip file, of one member or many, is unpacked."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, None
    while at < len(content):
        if content[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = content.index(b"\n", at)
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        length = int(line.rsplit(" ", 1)[1])
        body, at = content[end + 1:end + 1 + length], end + 1 + length
        if len(body) < length:
            raise ValueError(f"ARC record is cut short: {line[:200]}")
        if line.startswith("filedesc:"):
            fields = ARC_FIELDS[body.split(None, 1)[0].decode()]
            continue
        # Only the URL, at the front, may hold spaces.
        values = line.rsplit(" ", len(fields) - 1)
        yield dict(zip(fields, values, strict=True)), body


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP head (with its empty line) and payload; a body without a status
    line is payload only."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    found = re.search(rb"\r?\n\r?\n", body)
    return (body[:found.end()], body[found.end():]) if found else (body, b"")


def convert(archives: DataFrame) -> DataFrame:
    """WARC record fields for all records of ``archives(path, content)``, ARC
    files as Spark's binaryFile source reads them.  Identifiers derive from
    file and place, so a repeated conversion gives the same ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for number, (head, body) in enumerate(arc_records(content.as_py() or b"")):
                    http, payload = split_http(body)
                    d = head["date"].ljust(14, "0")
                    rows.append((f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{path} {number} {head['url']}')}>", head["url"],
                                 f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z", head["ip"],
                                 http, payload, len(payload), digest(payload)))
                columns = zip(*rows) if rows else [[]] * len(RECORD)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, RECORD.types)], schema=RECORD)

    return archives.select("path", "content").mapInArrow(run, RECORD_TYPE)


def mark_revisits(records: DataFrame, order: list[str], min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Adds ``refers_to``: null for responses, and for revisits the record_id
    of the response with the same payload, the first by ``order``.  Payloads
    below ``min_bytes`` are never revisits.  Digests and lengths stand for
    payloads, and the payloads themselves are not moved to find them."""
    first = (records.filter(F.col("payload_bytes") >= min_bytes)
             .groupBy("payload_digest", "payload_bytes")
             .agg(F.min(F.struct(*order, "record_id"))["record_id"].alias("first_id")))
    marked = lookup_join(records, first, ["payload_digest", "payload_bytes"], ["record_id"])
    return marked.withColumn("refers_to", F.when(F.col("first_id") != F.col("record_id"), F.col("first_id"))).drop(
        "first_id")


def _warc_record(row: dict) -> bytes:
    revisit = row["refers_to"] is not None
    block = (row["http"] or b"") + (b"" if revisit else row["payload"])
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", row["record_id"]),
            ("WARC-Date", row["date"]), ("WARC-Target-URI", row["uri"]), ("WARC-IP-Address", row["ip"]),
            ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
            ("Content-Type", "application/http; msgtype=response" if row["http"] else "application/octet-stream"),
            ("Content-Length", str(len(block)))]
    if revisit:
        head[2:2] = [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                     ("WARC-Refers-To", row["refers_to"]), ("X-Payload-Length", str(row["payload_bytes"]))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block


def write_warc(records: DataFrame, folder: str) -> None:
    """Writes ``records`` to gzipped WARC files in ``folder``, each of at most
    ``FILE_RECORDS`` records.  What ends a record ends a line of the writer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                rows = map(_warc_record, batch.slice(start, 100).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    (records.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END.decode()).option("maxRecordsPerFile", FILE_RECORDS)
     .option("compression", "gzip").text(folder))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")
        head = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines[1:])}
        length = int(head["content-length"])
        yield head, content[end + 4:end + 4 + length]
        at = end + 4 + length + len(RECORD_END)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, record_type, uri, http, payload_bytes, payload_digest,
    refers_to`` of all records of the WARC files in ``folder``; files may be
    empty.  What a response states of its payload is checked against the payload
    itself."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()),
                        ("http", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("refers_to", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for head, block in warc_records(content.as_py()):
                    http, payload = split_http(block)
                    stated, size = head["warc-payload-digest"].removeprefix("sha1:"), len(payload)
                    if head["warc-type"] == "revisit":
                        size = int(head["x-payload-length"])
                    elif digest(payload) != stated:
                        raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
                    rows.append((head["warc-record-id"], head["warc-type"], head.get("warc-target-uri"), http, size,
                                 stated, head.get("warc-refers-to")))
                columns = zip(*rows) if rows else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        run, "record_id string, record_type string, uri string, http binary, payload_bytes long, "
             "payload_digest string, refers_to string")
