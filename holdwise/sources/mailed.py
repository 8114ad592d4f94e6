"""Report workbooks out of zip archives and out of archives attached to mail messages."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.operators.archives import DATE_MEMBER, DC_MEMBER, LABEL_SEPARATOR, NO_MATCH_ERROR, archive_family, decode_legacy
from holdwise.session import ship_package, size_batches
from holdwise.sources.compound import compound_streams
from holdwise.sources.workbooks import DAMAGE, UNREADABLE

NO_ARCHIVE_ERROR = "no archive"
MEMBERS = {"dc": re.compile(DC_MEMBER, re.ASCII | re.IGNORECASE), "date": re.compile(DATE_MEMBER, re.ASCII | re.IGNORECASE)}
# Streams of an attachment in a mail message: long file name and data.
ATTACHMENT_NAME, ATTACHMENT_DATA = "__substg1.0_3707001F", "__substg1.0_37010102"

Item = tuple[int, str | None, bytes | None, str | None]  # number, name or label, content, error


def attachments(message: bytes | None) -> list[Item]:
    """Every attachment of a mail message, numbered from 0."""
    found: dict[str, dict[str, bytes]] = {}
    for path, content in compound_streams(message or b"").items():
        if len(path) == 2 and path[0].startswith("__attach_"):
            found.setdefault(path[0], {})[path[1]] = content
    return [(number, parts.get(ATTACHMENT_NAME, b"").decode("utf-16-le", "replace"), parts.get(ATTACHMENT_DATA), None)
            for number, (_, parts) in enumerate(sorted(found.items()))]


def report_members(archive: bytes | None, family: str, password: bytes | None) -> list[Item]:
    """Every report of an archive, numbered by its place in the directory."""
    reports = []
    with zipfile.ZipFile(io.BytesIO(archive or b"")) as opened:
        for number, entry in enumerate(opened.infolist()):
            name = entry.orig_filename
            if not entry.flag_bits & 0x800:
                name = decode_legacy(name.encode("cp437"))[0]
            if MEMBERS[family].fullmatch(name):
                reports.append((number, name, opened.read(entry, password), None))
    return reports


def _opened(files: DataFrame, keys: list[str], number: str, unpack: Callable[..., list[Item]], given: list[str]) -> DataFrame:
    """Rows of ``files`` replaced by what ``unpack`` finds in them; a damaged one gives number -1 and its error."""
    ship_package(files.sparkSession)
    size_batches(files.sparkSession)
    kept = [*keys, "name"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                try:
                    items = unpack(*(batch.column(c)[i].as_py() for c in given))
                except DAMAGE:
                    items = [(-1, None, None, UNREADABLE)]
                columns = zip(*items) if items else [[]] * 4
                kinds = [pa.int32(), pa.string(), pa.binary(), pa.string()]
                yield pa.record_batch([*(batch.column(c).take(pa.array([i] * len(items), pa.int32())) for c in kept),
                                       *(pa.array(c, k) for c, k in zip(columns, kinds))], [*kept, number, "item", "content", "error"])

    schema = ", ".join(f"{c} {files.schema[c].dataType.simpleString()}" for c in kept)
    return files.select(*dict.fromkeys([*kept, *given])).mapInArrow(
        run, f"{schema}, {number} int, item string, content binary, error string")


def report_workbooks(archives: DataFrame, messages: DataFrame, password: str | None = None) -> DataFrame:
    """Report workbooks with their bytes, from archives (archive_id, archive_name, content) and messages (file_id, filename, content).

    Returns source (``archive`` or ``file``), source_id, archive_no (of the
    attachment; 0 for archives), entry_no, label, content and error. Archives
    outside both families give nothing. An archive that can't be read, wholly or in
    one report, or that has no report gives one row with entry_no -1 and the
    reason; so does a message that can't be read or has no such archive, with
    archive_no -1 as well.
    """
    mail = messages.select(F.lit("file").alias("source"), F.col("file_id").alias("source_id"), F.col("filename").alias("name"), "content")
    attached = _opened(mail, ["source", "source_id"], "archive_no", attachments, ["content"])
    in_family = archive_family(F.col("item"))
    zipped = (archives.select(F.lit("archive").alias("source"), F.col("archive_id").alias("source_id"), F.lit(0).alias("archive_no"),
                              F.col("archive_name").alias("name"), "content")
              .unionByName(attached.where("error is null").select("source", "source_id", "archive_no", F.col("item").alias("name"), "content"))
              .withColumn("family", archive_family(F.col("name"))).where("family is not null"))
    secret = password.encode() if password else None

    def members(content: bytes | None, family: str) -> list[Item]:
        return report_members(content, family, secret) or [(-1, None, None, NO_MATCH_ERROR)]

    found = _opened(zipped, ["source", "source_id", "archive_no"], "entry_no", members, ["content", "family"])
    reports = found.select("source", "source_id", "archive_no", "entry_no", F.concat_ws(LABEL_SEPARATOR, "name", "item").alias("label"),
                           "content", "error")
    known = attached.groupBy("source_id").agg(F.max("error").alias("error"), F.max(in_family.isNotNull()).alias("useful"))
    failed = mail.drop("content").join(known, "source_id", "left").where(~F.coalesce("useful", F.lit(False))).select(
        "source", "source_id", F.lit(-1).alias("archive_no"), F.lit(-1).alias("entry_no"), F.col("name").alias("label"),
        F.lit(None).cast("binary").alias("content"), F.coalesce("error", F.lit(NO_ARCHIVE_ERROR)).alias("error"))
    return reports.unionByName(failed)
