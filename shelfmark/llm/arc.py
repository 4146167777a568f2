"""Converting legacy ARC web archives to WARC.

An ARC file starts with a version block that names the fields of every later
header line; each record is such a line, then as many bytes as it declares.
The converter makes up what WARC asks for and ARC lacks: record ids, ISO
timestamps, record types and digests.  Captures with equal payloads are stored
once, as the newest one; the others become revisit records that point to it.

Archives are read and written through Spark, so they can lie in any store it
reaches.  Output files are gzip-compressed.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import StageWriter

#: Smaller payloads are not worth a revisit record.
LEAST_SHARED = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records leave a task in batches of about this many bytes.
BATCH_BYTES = 4 << 20

#: Fields of a header line in version 1 of the format.
LEAST_FIELDS = 5

ARC_FIELDS = {
    "record_id": pa.string(),
    "type": pa.string(),
    "url": pa.string(),
    "ip": pa.string(),
    "date": pa.string(),
    "mime": pa.string(),
    "payload_digest": pa.string(),
    "head_bytes": pa.int64(),
    "payload_bytes": pa.int64(),
    "block": pa.binary(),
}
WARC_FIELDS = {
    "record_id": pa.string(),
    "type": pa.string(),
    "url": pa.string(),
    "date": pa.string(),
    "refers_to": pa.string(),
    "payload_digest": pa.string(),
    "head": pa.string(),
    "payload": pa.binary(),
}


def _head_bytes(block: bytes) -> int:
    """Where an HTTP message's payload begins; 0 if the block is no HTTP message."""
    return block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") and b"\r\n\r\n" in block else 0


def _sha1(data: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def parse_arc(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one ARC file, as rows of ``ARC_FIELDS``.

    The version block becomes a warcinfo record.  Its second line names the
    fields; both versions begin with URL, address, date and type and end with the
    length, so only their number matters.  Without that line there are five.  A URL may
    contain spaces, so header lines are split from the right.  Lines that are no
    header are skipped; an empty file has no records.
    """
    fields = LEAST_FIELDS
    at = 0
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        about = line.startswith("filedesc://")
        parts = line.split(" ") if about else line.rsplit(" ", fields - 1)
        if not parts[-1].isdecimal() or len(parts) < (LEAST_FIELDS if about else fields):
            at = end + 1
            continue
        block = data[end + 1 : end + 1 + int(parts[-1])]
        url, ip, date, mime = parts[:4]
        if about:
            kind, names = "warcinfo", block.decode("utf-8", "replace").splitlines()[1:2]
            fields = max(LEAST_FIELDS, len(names[0].split())) if names else LEAST_FIELDS
        else:
            kind = "response" if block.startswith(b"HTTP/") else "resource"
        head, d = _head_bytes(block), date.ljust(14, "0")
        yield (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>",
            kind,
            url,
            ip,
            f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
            mime,
            _sha1(block[head:]),
            head,
            len(block) - head,
            block,
        )
        at = end + 1 + len(block)


def parse_warc(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one WARC file, as rows of ``WARC_FIELDS``."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        block = data[end + 4 : end + 4 + int(headers["content-length"])]
        head = _head_bytes(block)
        names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-refers-to", "warc-payload-digest")
        yield *map(headers.get, names), block[:head].decode("utf-8", "replace"), block[head:]
        at = end + 4 + len(block)


def _records(spark: SparkSession, path: str, parse: Callable, fields: dict[str, pa.DataType]) -> DataFrame:
    """Parse every archive file under ``path``, compressed or not. A file is held in memory while it is parsed."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                data = content.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                rows, size = [], 0
                for row in parse(name.as_py(), data):
                    rows.append(row)
                    size += len(row[-1])
                    if size > BATCH_BYTES:
                        yield _batch(rows, fields)
                        rows, size = [], 0
                yield _batch(rows, fields)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    kinds = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "long"}
    return files.mapInArrow(parsed, ", ".join(f"{name} {kinds[kind]}" for name, kind in fields.items()))


def _batch(rows: list[tuple], fields: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values())], list(fields))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ARC files under ``path``, with the ids, dates and digests that WARC needs."""
    return _records(spark, path, parse_arc, ARC_FIELDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``: its headers, the HTTP head and the payload."""
    return _records(spark, path, parse_warc, WARC_FIELDS)


def _header(name: str, value: Column) -> Column:
    """A header line, or NULL for a missing value."""
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def convert(spark: SparkSession, arc: str, warc: str, least_shared: int = LEAST_SHARED) -> None:
    """Write the ARC files under ``arc`` as WARC files into the new folder ``warc``.

    Of captures with equal payloads of at least ``least_shared`` bytes, the
    newest is a response and the others revisit it; of equally new ones, the
    one with the largest URL and record id.
    """
    records = read_arc(spark, arc)
    stage = StageWriter(spark, "arc")
    captures = stage(
        records.filter((F.col("type") == "response") & (F.col("payload_bytes") >= least_shared)).select(
            "payload_digest", "date", "url", "record_id"
        )
    )
    newest = captures.groupBy("payload_digest").agg(
        F.max(F.struct("date", "url", "record_id")).alias("newest"), F.count(F.lit(1)).alias("n")
    )
    revisits = stage(
        captures.join(newest.filter("n > 1"), "payload_digest")
        .filter(F.col("record_id") != F.col("newest.record_id"))
        .select("record_id", "newest")
    )
    marked = records.join(revisits, "record_id", "left")
    is_revisit = F.col("newest").isNotNull()
    block = F.when(is_revisit, F.substring("block", F.lit(1), F.col("head_bytes").cast("int"))).otherwise(F.col("block"))
    http = F.when(F.col("type") == "response", F.lit("application/http; msgtype=response")).otherwise(F.col("mime"))
    header = F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(is_revisit, F.lit("revisit")).otherwise(F.col("type"))),
        _header("WARC-Record-ID", F.col("record_id")),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))),
        _header("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        _header("WARC-Payload-Digest", F.col("payload_digest")),
        _header("WARC-Profile", F.when(is_revisit, F.lit(REVISIT_PROFILE))),
        _header("WARC-Refers-To", F.col("newest.record_id")),
        _header("WARC-Refers-To-Target-URI", F.col("newest.url")),
        _header("WARC-Refers-To-Date", F.col("newest.date")),
        _header("Content-Type", http),
        _header("Content-Length", F.length("kept").cast("string")),
        F.lit("\r\n"),
    )
    written = marked.withColumn("kept", block).select(F.concat(header.cast("binary"), F.col("kept")).cast("string").alias("value"))
    # A record ends with two line breaks, which are what this writer puts between rows.
    written.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc)
