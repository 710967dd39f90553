"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file opens with a version block that fixes the fields of its header lines
(five in version 1, ten in version 2); each record is one header line and as many
bytes as the line declares.  The converter gives every record what WARC asks for:
an identifier, an ISO timestamp, a type and SHA-1 digests.  Of records with equal
payloads one keeps its payload and the others become ``revisit`` records.

Archives may be compressed, whole or record by record.  They are streamed, so a
task holds one archive as stored and one batch of its records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.operators.components import saved
from pomona.session import ship_package

#: Fields after the URL in an ARC header line, by version; the declared length comes last.
ARC_FIELDS = {
    "1": ("ip", "date", "content_type", "length"),
    "2": ("ip", "date", "content_type", "status", "checksum", "location", "offset", "file", "length"),
}
_BATCH_BYTES = 8 << 20
#: Writer options for archives that are compressed quickly; they are somewhat larger than at the default level.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

ARC_SCHEMA = (
    "record_id string, target_uri string, ip string, date string, type string, content_type string,"
    " payload_digest string, payload_bytes long, http_header binary, payload binary"
)
#: What finding equal payloads takes: the records without payloads, and the file each one lies in.
_PLACED_SCHEMA = ARC_SCHEMA.rpartition(",")[0] + ", file string"
WARC_SCHEMA = (
    "record_id string, type string, date string, target_uri string, refers_to string,"
    " payload_digest string, payload_bytes long, http_header binary, payload binary"
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _open(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response as (header with its empty line, payload); anything else is payload only."""
    if block.startswith(b"HTTP/"):
        for gap in (b"\r\n\r\n", b"\n\n"):
            head, found, payload = block.partition(gap)
            if found:
                return head + gap, payload
        return block, b""
    return b"", block


def iso_date(stamp: str) -> str:
    """``YYYYMMDDhhmmss``, possibly cut short, as an ISO timestamp; unreadable ones become 1970."""
    full = stamp + "00000101000000"[len(stamp) :]
    try:
        return datetime.strptime(full, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


class DamagedRecord(NamedTuple):
    """A place in an archive that holds no whole record: the record's number in the file, and what is wrong."""

    number: int
    reason: str


def _arc_entries(content: bytes, name: str) -> Iterator[dict | DamagedRecord]:
    stream, fields, number = _open(content), ARC_FIELDS["1"], 0
    lost = False  # after a header that says nothing of its length, the next good one is looked for
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            text = line.decode("utf-8", "replace").rstrip("\r\n")
            url, *values = text.rsplit(" ", len(fields))
            if text.startswith("filedesc:"):
                # the version block always has the five fields of version 1, or all ten
                url, *values = text.rsplit(" ", 1)
            if not values or not re.fullmatch("[0-9]{1,18}", values[-1]) or (len(values) < len(fields) and url[:9] != "filedesc:"):
                if not lost:
                    number += 1
                    yield DamagedRecord(number, "header")
                lost = True
                continue
            lost = False
            length = int(values[-1])
            block = stream.read(length)
            if url.startswith("filedesc:"):
                version = block.split(None, 1)[:1]
                fields = ARC_FIELDS.get((version or [b"1"])[0].decode("ascii", "replace"), ARC_FIELDS["1"])
                continue
            number += 1
            if len(block) < length:
                yield DamagedRecord(number, "cut short")
                return
            head = dict(zip(fields, values, strict=True))
            http, payload = split_http(block)
            yield {
                "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}>",
                "file": name,
                "target_uri": url,
                "ip": head["ip"],
                "date": iso_date(head["date"]),
                "type": "response" if http else "resource",
                "content_type": "application/http; msgtype=response" if http else head["content_type"],
                "payload_digest": sha1_base32(payload),
                "payload_bytes": len(payload),
                "http_header": http,
                "payload": payload,
            }
    except (EOFError, OSError, zlib.error):  # the compressed file itself is cut or damaged
        yield DamagedRecord(number + 1, "compression")


def parse_arc(content: bytes, name: str) -> Iterator[dict]:
    """The whole records of one ARC file; ``name`` and the place in the file make their identifiers."""
    return (entry for entry in _arc_entries(content, name) if isinstance(entry, dict))


def _parse_damaged(content: bytes, name: str) -> Iterator[dict]:
    for entry in _arc_entries(content, name):
        if isinstance(entry, DamagedRecord):
            yield {"file": name, "number": entry.number, "reason": entry.reason, "payload_bytes": 0}


def parse_warc(content: bytes, name: str = "") -> Iterator[dict]:
    """The records of one WARC file, without its ``warcinfo`` records."""
    stream = _open(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.strip().lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        if head["warc-type"] == "warcinfo":
            continue
        http, payload = split_http(block)
        yield {
            "record_id": head["warc-record-id"],
            "type": head["warc-type"],
            "date": head["warc-date"],
            "target_uri": head.get("warc-target-uri"),
            "refers_to": head.get("warc-refers-to"),
            "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": int(head.get("x-payload-length", len(payload))),
            "http_header": http,
            "payload": None if head["warc-type"] == "revisit" else payload,
        }


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _read_archives(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    ship_package(spark)
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(","))])
    payload = "payload" in arrow.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(batch.num_rows):
                rows, size = [], 0
                for record in parse(batch.column(1)[place].as_py(), batch.column(0)[place].as_py()):
                    rows.append({k: record[k] for k in arrow.names})
                    size += 500 + (record["payload_bytes"] if payload else 0)
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    return _files(spark, path).mapInArrow(run, schema)


def _without_payload(schema: str) -> str:
    return schema.rpartition(",")[0]


def read_arc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Whole records of all ARC files in a folder (``ARC_SCHEMA``); ``payload=False`` leaves the payloads out."""
    return _read_archives(spark, path, parse_arc, ARC_SCHEMA if payload else _without_payload(ARC_SCHEMA))


def damaged_arc(spark: SparkSession, path: str) -> DataFrame:
    """``file, number, reason`` for what ``read_arc`` leaves out.

    ``header``: a header line lacks fields or a length, and all up to the next good one
    is lost; ``cut short``: the file ends before the declared length; ``compression``:
    a compressed file is cut or damaged, and what follows is lost.
    """
    return _read_archives(spark, path, _parse_damaged, "file string, number long, reason string")


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all WARC files in a folder (``WARC_SCHEMA``), revisits with their original's digest and size."""
    return _read_archives(spark, path, parse_warc, WARC_SCHEMA if payload else _without_payload(WARC_SCHEMA))


def _warc_record(row: dict) -> bytes:
    """One record up to the end of its block."""
    revisit = row["refers_to"] is not None
    block = row["http_header"] + (b"" if revisit else row["payload"])
    head = [
        "WARC/1.0",
        f"WARC-Type: {'revisit' if revisit else row['type']}",
        f"WARC-Record-ID: {row['record_id']}",
        f"WARC-Date: {row['date']}",
        f"WARC-Target-URI: {row['target_uri']}",
        f"WARC-IP-Address: {row['ip']}",
        f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        f"X-Payload-Length: {row['payload_bytes']}",
        f"Content-Type: {row['content_type']}",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head[2:2] = [f"WARC-Refers-To: {row['refers_to']}", f"WARC-Profile: {_IDENTICAL}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block


def find_revisits(records: DataFrame, order: str, min_bytes: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """``record_id``, ``refers_to`` and the ``keep`` columns of records whose payload an earlier one (by ``order``) holds.

    Only payloads of at least ``min_bytes`` count.  Groups meet as digests; their
    minimum is taken in each task first, so a payload that a third of all records
    share is no burden.
    """
    light = records.where(F.col("payload_bytes") >= min_bytes).select(
        "payload_digest", F.struct(F.col(order).alias("place"), "record_id").alias("record"), *keep
    )
    first = light.groupBy("payload_digest").agg(F.min("record").alias("original"), F.count(F.lit(1)).alias("n"))
    return (
        light.join(first.where("n > 1"), "payload_digest")
        .where("record.record_id <> original.record_id")
        .select("record.record_id", F.col("original.record_id").alias("refers_to"), *keep)
    )


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, order=None, min_revisit_bytes: int = 0) -> None:
    """Write the records of all ARC files below ``arc_path`` as compressed WARC files to ``warc_path``.

    Of equal payloads the record that comes first by ``order`` keeps the payload;
    ``order`` is a Column over ``ARC_SCHEMA`` (without payload), by default the
    date.  Ties go to the smaller record identifier.

    Each archive meets the list of its revisits as a whole, as it is stored, and is
    then converted record by record: unpacked payloads are never shuffled.
    """
    order = F.col("date") if order is None else order
    placed = _read_archives(spark, arc_path, parse_arc, _PLACED_SCHEMA)
    # used twice; without payloads it is small, while reading the archives again is not
    placed = saved(placed.select("record_id", "payload_digest", "payload_bytes", "file", order.alias("place")), "placed-records")
    revisits = find_revisits(placed, "place", min_revisit_bytes, keep=("file",))
    lists = revisits.groupBy(F.col("file").alias("path")).agg(
        F.collect_list(F.struct("record_id", "refers_to")).alias("revisits")
    )
    archives = _files(spark, arc_path).join(lists, "path", "left").select("path", "content", "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        info = b"software: pomona\r\nformat: WARC File Format 1.0\r\n"
        head = (
            f"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\n"
            f"WARC-Date: {datetime.now():%Y-%m-%dT%H:%M:%SZ}\r\n"
            f"Content-Type: application/warc-fields\r\nContent-Length: {len(info)}\r\n\r\n"
        )
        records, size = [head.encode() + info], 0
        for batch in batches:
            for place in range(batch.num_rows):
                path, content, revisits = (column[place].as_py() for column in batch.columns)
                refers_to = {x["record_id"]: x["refers_to"] for x in revisits or ()}
                for record in parse_arc(content, path):
                    records.append(_warc_record(record | {"refers_to": refers_to.get(record["record_id"])}))
                    size += len(records[-1])
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])
                        records, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    # a WARC record ends with two line breaks, which is what separates the lines written here
    lines = archives.mapInArrow(write, "value binary").select(F.col("value").cast("string").alias("value"))
    # at the default level, compression alone takes half the time of a conversion
    lines.write.option("lineSep", "\r\n\r\n").options(**FAST_GZIP).text(warc_path)
