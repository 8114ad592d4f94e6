"""Workbooks, archives and messages as bytes. Files are made up by the tests, or come from the tables where noted."""

import io
import struct
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdwise.plans import reports
from holdwise.sources.mailed import attachments, report_workbooks
from holdwise.sources.workbooks import DAMAGE, cell_number, number_text, read_workbooks, sheets_of

XLSX = {
    "xl/workbook.xml": '<workbook xmlns:r="r"><sheets><sheet name="late" r:id="b"/><sheet name="none" r:id="a"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": '<R><r Id="a" Type="x/worksheet" Target="/xl/one.xml"/><r Id="b" Type="x/worksheet" Target="two.xml"/></R>',
    "xl/sharedStrings.xml": "<sst><si><t> ISIN </t></si><si><r><t>a</t></r><r><t>b</t></r><rPh><t>no</t></rPh></si></sst>",
    "xl/styles.xml": '<s><numFmts><numFmt numFmtId="170" formatCode="yyyy&quot;h&quot;"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></s>',
    "xl/one.xml": '<w><sheetData><row r="1"><c r="A1"/></row></sheetData></w>',
    "xl/two.xml": '<w><sheetData><row r="1"><c r="B1" t="s"><v>0</v></c></row><row r="3"><c r="A3" t="s"><v>1</v></c><c s="1"><v>45292</v></c>'
                  '<c><v>1.50E3</v></c><c r="E3" t="inlineStr"><is><t></t></is></c></row></sheetData></w>',
}


def zipped(parts: dict[str, str | bytes]) -> bytes:
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for name, content in parts.items():
            z.writestr(name, content)
    return target.getvalue()


def compound(entries: list[tuple[str, int, int, int, bytes]]) -> bytes:
    """A compound file from (name, kind, next, child, content), the first being the root; contents are padded to 4096 bytes."""
    chain, body, directory = [0xFFFFFFFD, *range(2, 5), 0xFFFFFFFE], b"", b""
    for name, kind, after, child, content in entries:
        start = 0xFFFFFFFE
        if kind == 2:
            content = content.ljust(-(-max(len(content), 4096) // 512) * 512, b"\0")
            start, body = len(chain), body + content
            chain += [*range(start + 1, start + len(content) // 512), 0xFFFFFFFE]
        text = name.encode("utf-16-le")
        directory += text.ljust(64, b"\0") + struct.pack("<HBBIII", len(text) + 2, kind, 1, 0xFFFFFFFF, after, child) + bytes(36)
        directory += struct.pack("<IQ", start, len(content))
    header = bytes.fromhex("D0CF11E0A1B11AE1") + bytes(16) + struct.pack("<HHHHH", 62, 3, 0xFFFE, 9, 6) + bytes(10)
    header += struct.pack("<8I", 1, 1, 0, 4096, 0xFFFFFFFE, 0, 0xFFFFFFFE, 0) + struct.pack("<109I", 0, *[0xFFFFFFFF] * 108)
    assert len(header) == 512 and len(chain) <= 128
    return header + struct.pack("<128I", *chain, *[0xFFFFFFFF] * (128 - len(chain))) + directory.ljust(2048, b"\0") + body


def old_workbook() -> bytes:
    def record(kind, body=b""):
        return struct.pack("<HH", kind, len(body)) + body

    def book(at):
        return b"".join([record(0x809, bytes(16)), record(0xE0, bytes(20)), record(0xE0, struct.pack("<HH", 0, 14) + bytes(16)),
                         record(0x85, struct.pack("<IBB", at, 0, 0) + b"\x03\x00old"),
                         # the second text changes its width where the record is continued
                         record(0xFC, struct.pack("<II", 2, 2) + b"\x01\x00\x00x" + b"\x04\x00\x00ab"), record(0x3C, b"\x01" + "市值".encode("utf-16-le")),
                         record(0x0A)])

    cells = [record(0x809, bytes(16)), record(0xFD, struct.pack("<HHHI", 0, 1, 0, 1)), record(0x203, struct.pack("<HHHd", 2, 0, 1, 45292.0)),
             record(0xBD, struct.pack("<HHHiHiH", 2, 1, 0, -5 * 4 + 2, 0, 12345 * 4 + 3, 2)),
             record(0x06, struct.pack("<HHH", 3, 0, 0) + b"\0" * 6 + b"\xff\xff" + bytes(8)), record(0x207, b"\x02\x00\x00ok"), record(0x0A)]
    return compound([("Root Entry", 5, 0xFFFFFFFF, 1, b""), ("Workbook", 2, 0xFFFFFFFF, 0xFFFFFFFF, book(len(book(0))) + b"".join(cells))])


def test_numbers_read_as_short_texts():
    assert [number_text(x) for x in (0.1, 3.0, 1e22, 1.5e-7, -2.50)] == ["0.1", "3", "10000000000000000000000", "0.00000015", "-2.5"]
    assert [cell_number(x, True, False) for x in (1.0, 59.0, 61.0, 45292.75)] == ["1900-01-01", "1900-02-28", "1900-03-01", "2024-01-01"]


def test_both_formats_give_grids(spark):
    files = spark.createDataFrame([(1, zipped(XLSX)), (2, old_workbook()), (3, zipped(XLSX)[:-30]), (4, old_workbook()[:3000]), (5, None), (6, b"")],
                                  "file_id long, content binary")
    found = sorted(tuple(r) for r in read_workbooks(files).collect())
    assert [(*r[:4], r[4]) for r in found if r[5] is None] == [
        (1, 0, 0, "late", [None, " ISIN ", None]), (1, 0, 1, "late", [None] * 3), (1, 0, 2, "late", ["ab", "2024-01-01", "1500"]),
        (2, 0, 0, "old", [None, "ab市值", None]), (2, 0, 1, "old", [None] * 3), (2, 0, 2, "old", ["2024-01-01", "-5", "123.45"]),
        (2, 0, 3, "old", ["ok", None, None])]
    assert [r for r in found if r[5]] == [(n, -1, -1, None, None, "unreadable") for n in (3, 4, 5, 6)]


def test_reports_come_out_of_archives_and_messages(spark):
    reports_zip = zipped({"越權檢核113-1-2.xls": b"one", "notes.txt": b"", "sub/越權檢核113-1-2.xls": b""})
    name, data = "20240102.zip".encode("utf-16-le"), reports_zip.ljust(4096, b"\0")
    none = 0xFFFFFFFF
    message = compound([("Root Entry", 5, none, 1, b""), ("__attach_version1.0_#00000000", 1, none, 2, b""),
                        ("__substg1.0_3707001F", 2, 3, none, name), ("__substg1.0_37010102", 2, none, none, data)])
    assert attachments(message)[0][1].rstrip("\0") == "20240102.zip"
    archives = spark.createDataFrame([(1, "20240102.zip", reports_zip), (2, "20240102.zip", reports_zip[:-9]), (3, "20240102.ZIP", zipped({"a": b""})),
                                      (4, "other.zip", b"")], "archive_id long, archive_name string, content binary")
    mail = spark.createDataFrame([(8, "a.msg", b"cut"), (9, "b.msg", compound([("Root Entry", 5, none, none, b"")]))],
                                 "file_id long, filename string, content binary")
    found = {(r.source, r.source_id, r.archive_no, r.entry_no): (r.label, r.content, r.error) for r in report_workbooks(archives, mail).collect()}
    assert found == {("archive", 1, 0, 0): ("20240102.zip › 越權檢核113-1-2.xls", b"one", None), ("archive", 2, 0, -1): ("20240102.zip", None, "unreadable"),
                     ("archive", 3, 0, -1): ("20240102.ZIP", None, "no matching report"),
                     ("file", 8, -1, -1): ("a.msg", None, "unreadable"), ("file", 9, -1, -1): ("b.msg", None, "no archive")}


def test_given_files_are_read_or_listed(spark, root):
    """On the given tables: encrypted archives open with the password alone, and every workbook has one status."""
    opened = reports.archive_workbooks(spark, root).where("error is null").select("source_id", "content").collect()
    locked = reports.archive_workbooks(spark, root, "wrong").where("error is null").count()
    assert 0 < locked < len(opened)
    for r in opened:
        try:
            assert sheets_of(r.content)
        except DAMAGE:
            pytest.fail(f"workbook of {r.source_id}")
    status = reports.report_file_status(spark, root)
    rows = reports.read_report_files(spark, root).groupBy(*reports.WORKBOOK).agg(F.count("*").alias("n"), F.countDistinct("report_date").alias("dates"))
    good = {tuple(r) for r in status.where("error is null").select(*reports.WORKBOOK, "n_rows").collect()}
    assert good == {tuple(r)[:5] for r in rows.where("dates = 1").collect()}


def test_files_reach_python_a_few_megabytes_at_a_time(spark):
    files = spark.range(0, 40, 1, 1).selectExpr("id as file_id", "cast(repeat('x', 1000000) as binary) as content")
    read_workbooks(files)
    sizes = files.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.nbytes])], ["size"]) for b in batches), "size long")
    assert max(r.size for r in sizes.collect()) < 8_000_000
