"""Conversion of legacy ARC web archives to WARC, and reading WARC archives.

An ARC archive opens with a ``filedesc:`` record whose second line names the
format version; every record is one line of fields, the last of which is the
length of what follows. WARC wants more than those lines say: record
identifiers, ISO timestamps, record types and digests are made from them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.tables import written
from holdwise.session import scratch_dir, ship_package

# Fields of a record line by format version.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
LEAST_SHARED_BYTES = 1000
RECORDS_PER_FILE = 1000
_IDS = uuid.UUID("5ff1e8bc-6b8c-4d2e-9a57-3d0d6f0a7c11")

RECORD_SCHEMA = ("archive string, offset long, record_key long, record_id string, url string, ip string, date string, "
                 "type string, payload_bytes long, payload_sha1 string, http binary, payload binary, error string")


def record_line(line: bytes, fields: list[str]) -> dict[str, bytes] | None:
    """Values of a record line by field, spaces in a URL staying in the URL; None if date or length are missing."""
    values = dict(zip(fields, line.rsplit(b" ", len(fields) - 1)))
    good = len(values) == len(fields) and all(values[name].isdigit() and len(values[name]) < 19 for name in ("date", "length"))
    return values if good else None


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, fields, block) of every record but the opening one.

    What can't be read has ``error`` as its only field: a garbled line with all
    that follows up to the next record line; a block that the end of the
    archive cuts short; an opening record that names an unknown version, with the rest of the archive.
    """
    fields, at, lost = ARC_FIELDS[b"1"], 0, False
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].rstrip(b"\r")
        opening = line.startswith(b"filedesc:") and line.rsplit(b" ", 1)[-1].isdigit()
        values = {"length": line.rsplit(b" ", 1)[-1]} if opening else record_line(line, fields)
        if values is None:
            if line and not lost:
                yield at, {"error": "garbled record line"}, b""
                lost = True
            at = end + 1
            continue
        size, lost = int(values["length"]), False
        block = content[end + 1:end + 1 + size]
        if len(block) < size:
            yield at, {"error": "cut short"}, b""
            return
        if not opening:
            yield at, {name: value.decode("utf-8", "replace") for name, value in values.items()}, block
        elif (version := block.split(b" ", 1)[0]) in ARC_FIELDS:
            fields = ARC_FIELDS[version]
        else:
            yield at, {"error": "unknown version"}, b""
            return
        at = end + 1 + size


def iso_date(date: str) -> str:
    """``yyyyMMddHHmmss``, or a shorter legacy date, as a WARC timestamp."""
    d = date + "00000101000000"[len(date):] if len(date) < 14 else date[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Response headers (with their blank line) and payload; a block without headers is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block, b"") if end < 0 else (block[:end + 4], block[end + 4:])


def http_header(http: bytes, name: str) -> str | None:
    for line in http.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def record_number(http: bytes, name: str) -> int | None:
    """The number in an HTTP header; null if it is missing or no number of 64 bits."""
    value = http_header(http, name)
    return int(value) if value and re.fullmatch("-?[0-9]{1,18}", value) else None


def read_arc(archives: DataFrame, key_header: str) -> DataFrame:
    """One row per record of ARC archives given as (name, content); null contents have no records.

    ``key_header`` names the HTTP header that carries a record's own number.
    Types: ``response`` for HTTP responses, else ``resource``. The record id
    follows from archive name and offset, so reruns agree. What can't be read
    gives a row with ``archive``, ``offset`` and ``error`` alone.
    """
    ship_package(archives.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content")):
                rows = []
                for offset, fields, block in arc_records(content.as_py() or b""):
                    if "error" in fields:
                        rows.append((name, offset, *[None] * 10, fields["error"]))
                        continue
                    http, payload = split_http(block)
                    rows.append((name, offset, record_number(http, key_header), str(uuid.uuid5(_IDS, f"{name}:{offset}")), fields["url"],
                                 fields["ip"], iso_date(fields["date"]), "response" if http else "resource", len(payload),
                                 hashlib.sha1(payload).hexdigest(), http, payload, None))
                kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.string()]
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return archives.select("name", "content").mapInArrow(run, RECORD_SCHEMA)


def with_revisits(records: DataFrame, least: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Of records with equal payloads of ``least`` bytes or more, one stays a response; others refer to it.

    It is the one with the largest record_key (ties: largest record_id). Adds
    ``refers_to``, null unless the type becomes ``revisit``. The shared
    payloads are written first: Spark then knows their number, and moves the
    records themselves only if that is large.
    """
    shared = F.col("payload_bytes") >= least
    leader = (records.where(shared).select("payload_sha1", "record_key", "record_id").groupBy("payload_sha1")
              .agg(F.max(F.struct("record_key", "record_id")).alias("leader"), F.count("*").alias("many")).where("many > 1")
              .select(F.col("payload_sha1").alias("leader_sha1"), F.col("leader.record_id").alias("leader_id")))
    leader = written(leader, "shared-payloads")
    again = shared & F.col("leader_id").isNotNull() & (F.col("leader_id") != F.col("record_id"))
    return (records.join(leader, F.col("payload_sha1") == F.col("leader_sha1"), "left")
            .withColumn("refers_to", F.when(again, F.col("leader_id")))
            .withColumn("type", F.when(again, "revisit").otherwise(F.col("type"))).drop("leader_sha1", "leader_id"))


def warc_record(r: dict) -> bytes:
    """A whole WARC/1.0 record; a revisit keeps the HTTP headers and leaves out the payload."""
    body = r["http"] + (b"" if r["type"] == "revisit" else r["payload"])
    lines = ["WARC/1.0", f"WARC-Type: {r['type']}", f"WARC-Record-ID: <urn:uuid:{r['record_id']}>", f"WARC-Date: {r['date']}",
             f"WARC-Target-URI: {r['url']}", f"WARC-IP-Address: {r['ip']}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(r['payload_sha1'])).decode()}",
             f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}"]
    if r["type"] == "revisit":
        lines += [f"WARC-Refers-To: <urn:uuid:{r['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
    lines += [f"Content-Type: {'application/http; msgtype=response' if r['http'] else 'application/octet-stream'}",
              f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(lines).encode() + body + b"\r\n\r\n"


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files of at most RECORDS_PER_FILE records below ``path``.

    Spark's text writer does the writing, so any file system it knows will do
    and a lost task leaves nothing behind. It ends each line with a line feed,
    which is the last byte of a record.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows = batch.slice(at, 100).to_pylist()
                yield pa.record_batch([pa.array([warc_record(r)[:-1] for r in rows], pa.binary())], ["record"])

    lines = records.mapInArrow(run, "record binary").select(F.expr("cast(record as string)").alias("value"))
    lines.write.option("compression", "gzip").option("lineSep", "\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of every record, by declared lengths."""
    at = 0
    while (start := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", start)
        pairs = (line.partition(":") for line in content[start:end].decode("utf-8", "replace").split("\r\n")[1:])
        fields = {k.strip().lower(): v.strip() for k, _, v in pairs}
        size = int(fields["content-length"])
        yield fields, content[end + 4:end + 4 + size]
        at = end + 4 + size


def read_warc(spark: SparkSession, path: str, key_header: str) -> DataFrame:
    """(record_key, record_id, type, refers_to, payload_bytes, payload_sha1) of the WARC files below ``path``.

    Lengths and digests of responses are taken from the payload read, those
    of revisits are null: the record they refer to has them.
    """
    ship_package(spark)
    schema = "record_key long, record_id string, type string, refers_to string, payload_bytes long, payload_sha1 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(zlib.decompress(content.as_py(), 47)):
                    http, payload = split_http(block)
                    again = fields["warc-type"] == "revisit"
                    rows.append((record_number(http, key_header), fields["warc-record-id"][10:-1], fields["warc-type"],
                                 fields["warc-refers-to"][10:-1] if again else None, None if again else len(payload),
                                 None if again else hashlib.sha1(payload).hexdigest()))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
                columns = zip(*rows) if rows else [[]] * 6
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["record_key", "record_id", "type", "refers_to", "payload_bytes", "payload_sha1"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def convert(archives: DataFrame, key_header: str, path: str | None = None) -> DataFrame:
    """Convert ARC archives (name, content) to WARC files below ``path`` and read those back.

    Returns per record: record_key, payload_bytes, payload_sha1, type and
    refers_to (the record_key of the response that a revisit refers to). The
    length and digest of a revisit are those of that response. What can't be read
    of an archive gives a row of type ``unreadable`` and nulls. Without a
    ``path`` the files go to a new folder below the shared checkpoint folder.
    """
    spark = archives.sparkSession
    path = path or scratch_dir(spark, "warc")
    records = written(read_arc(archives, key_header), "arc-records")
    write_warc(with_revisits(records.where("error is null").drop("error")), path)
    found = read_warc(spark, path, key_header)
    told = found.where("type <> 'revisit'").select(
        F.col("record_id").alias("told_id"), F.col("record_key").alias("told_key"),
        F.col("payload_bytes").alias("told_bytes"), F.col("payload_sha1").alias("told_sha1"))
    converted = (found.join(told, F.col("refers_to") == F.col("told_id"), "left")
                 .select("record_key", F.coalesce("payload_bytes", "told_bytes").alias("payload_bytes"),
                         F.coalesce("payload_sha1", "told_sha1").alias("payload_sha1"), "type", F.col("told_key").alias("refers_to")))
    return converted.unionByName(records.where("error is not null").select(F.lit("unreadable").alias("type")), allowMissingColumns=True)
