"""Workbook files, .xlsx and .xls, as plain grids of cell texts.

Each task reads its own files; one file's sheets are the most it holds. From
the grids on, everything is column expressions (see ``operators.sheets``).
"""

from __future__ import annotations

import datetime as dt
import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from holdwise.session import ship_package, size_batches
from holdwise.sources.compound import SIGNATURE, compound_streams

UNREADABLE = "unreadable"
DAMAGE = (ValueError, LookupError, OverflowError, EOFError, RuntimeError, struct.error, zlib.error, zipfile.BadZipFile,
          ElementTree.ParseError)
ROWS_PER_BATCH = 2000
# Built-in number formats that show a date.
DATE_FORMATS = {14, 15, 16, 17, 22, *range(27, 32), 34, 35, 36, *range(50, 59)}
ERROR_TEXTS = {0: "#NULL!", 7: "#DIV/0!", 15: "#VALUE!", 23: "#REF!", 29: "#NAME?", 36: "#NUM!", 42: "#N/A"}

Grid = dict[tuple[int, int], str]  # (row, column) -> text of cells that aren't empty


def number_text(value: float) -> str:
    """The shortest decimal text that reads as the same double, without exponent."""
    text = format(Decimal(repr(value)), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def is_date_format(number: int, codes: dict[int, str]) -> bool:
    """Whether a number format shows a date, by its code if it has one (quoted and bracketed parts aside)."""
    if number not in codes:
        return number in DATE_FORMATS
    code = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]|_.', "", codes[number].lower())
    return bool(re.search("[yd]|mmm", code))


def cell_number(value: float, is_date: bool, since_1904: bool) -> str:
    if is_date and 0 <= value < 2958466:
        days = int(value) + (1462 if since_1904 else 0)
        return str(dt.date(1899, 12, 30) + dt.timedelta(days + (days < 60)))  # 1900 counts as a leap year
    return number_text(value)


# ------------------------------------------------------------------ .xlsx
def _local(element) -> str:
    return element.tag.rpartition("}")[2]


def _text(element) -> str:
    """Text of a string item: its own and that of its formatted runs, without phonetic hints."""
    parts = [t.text or "" for child in element for t in ([child] if _local(child) == "t" else child if _local(child) == "r" else [])
             if _local(t) == "t"]
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), "".join(parts))


def _column(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number - 1


def xlsx_sheets(content: bytes) -> Iterator[tuple[str, Grid]]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = set(archive.namelist())

    def part(name: str):
        return ElementTree.fromstring(archive.read(name)) if name in parts else ElementTree.Element("none")

    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    targets = {r.get("Id"): r for r in part("xl/_rels/workbook.xml.rels")}
    shared = [_text(item) for item in part("xl/sharedStrings.xml") if _local(item) == "si"]
    styles = part("xl/styles.xml")
    codes = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.iter() if _local(f) == "numFmt"}
    dates = [is_date_format(int(x.get("numFmtId", 0)), codes) for xfs in styles if _local(xfs) == "cellXfs" for x in xfs]
    since_1904 = any(_local(e) == "workbookPr" and e.get("date1904") in ("1", "true") for e in book)
    for sheet in (s for s in book.iter() if _local(s) == "sheet"):
        link = targets[next(v for k, v in sheet.items() if k.endswith("}id"))]
        grid: Grid = {}
        if link.get("Type", "").endswith("/worksheet"):
            target = link.get("Target")
            content = archive.read(target[1:] if target.startswith("/") else f"xl/{target}")
            row = -1
            for element in (e for e in ElementTree.fromstring(content).iter() if _local(e) == "row"):
                row = int(element.get("r", row + 2)) - 1
                column = -1
                for cell in element:
                    column = _column(cell.get("r")) if cell.get("r") else column + 1
                    inner = {_local(e): e for e in cell}
                    kind, value = cell.get("t", "n"), inner["v"].text or "" if "v" in inner else ""
                    if kind == "inlineStr":
                        value = _text(inner["is"]) if "is" in inner else ""
                    elif value and kind == "s":
                        value = shared[int(value)]
                    elif value and kind == "b":
                        value = "TRUE" if value == "1" else "FALSE"
                    elif value and kind == "n":
                        style = int(cell.get("s", 0))
                        value = cell_number(float(value), style < len(dates) and dates[style], since_1904)
                    if value:
                        grid[row, column] = value
        yield sheet.get("name"), grid


# ------------------------------------------------------------------- .xls
def _records(stream: bytes, at: int) -> Iterator[tuple[int, bytes]]:
    """Records of one part of the stream, parts nested in it left out."""
    depth = 0
    while True:
        kind, size = struct.unpack_from("<HH", stream, at)
        body = stream[at + 4:at + 4 + size]
        if len(body) < size:
            raise ValueError("cut short")
        at += 4 + size
        depth += (kind == 0x809) - (kind == 0x0A)
        if depth <= 0:
            return
        if depth == 1:
            yield kind, body


def _texts(parts: list[bytes], count: int, length: str = "<H") -> list[str]:
    """``count`` strings from a record and its continuations; a string cut in two names its width anew."""
    texts, part, at = [], 0, 0
    for _ in range(count):
        if at >= len(parts[part]):
            part, at = part + 1, 0
        (left,) = struct.unpack_from(length, parts[part], at)
        at += struct.calcsize(length)
        flags, at = parts[part][at], at + 1
        skip = 0
        if flags & 8:
            skip, at = 4 * struct.unpack_from("<H", parts[part], at)[0], at + 2
        if flags & 4:
            skip, at = skip + struct.unpack_from("<I", parts[part], at)[0], at + 4
        units = b""
        while left:
            if at >= len(parts[part]):
                part, flags, at = part + 1, parts[part + 1][0], 1
            width = 1 + (flags & 1)
            piece = parts[part][at:at + left * width]
            left, at = left - len(piece) // width, at + len(piece)
            units += piece if width == 2 else piece.decode("latin-1").encode("utf-16-le")
        texts.append(units.decode("utf-16-le", "replace"))
        while skip > len(parts[part]) - at and part + 1 < len(parts):
            skip, part, at = skip - (len(parts[part]) - at), part + 1, 0
        at += skip
    return texts


def _packed_number(packed: int) -> float:
    """A number in 30 bits: an integer or the upper part of a double, either perhaps in hundredths."""
    value = float(packed >> 2) if packed & 2 else struct.unpack("<d", struct.pack("<Q", (packed & 0xFFFFFFFC) << 32))[0]
    return value / 100 if packed & 1 else value


def xls_sheets(content: bytes) -> Iterator[tuple[str, Grid]]:
    stream = compound_streams(content)[("Workbook",)]
    sheets, codes, formats, shared, last, since_1904 = [], {}, [], [], None, False
    for kind, body in _records(stream, 0):
        if kind == 0x2F:
            raise ValueError("encrypted")
        if kind == 0x3C and last == 0xFC:
            shared.append(body)
            continue
        last = kind
        if kind == 0x85:
            sheets.append((*struct.unpack_from("<IBB", body), _texts([body[6:]], 1, "<B")[0]))
        elif kind == 0x41E:
            codes[struct.unpack_from("<H", body)[0]] = _texts([body[2:]], 1)[0]
        elif kind == 0xE0:
            formats.append(struct.unpack_from("<H", body, 2)[0])
        elif kind == 0x22:
            since_1904 = body[0] == 1
        elif kind == 0xFC:
            count, shared = struct.unpack_from("<I", body, 4)[0], [body[8:]]
    texts = _texts(shared, count) if shared else []
    dates = [is_date_format(f, codes) for f in formats]
    for at, _, sheet_kind, name in sheets:
        grid: Grid = {}
        place = None
        for kind, body in _records(stream, at) if sheet_kind == 0 else ():
            if kind == 0x207 and place:
                grid[place] = _texts([body], 1)[0]
            if kind not in (0xFD, 0x204, 0x203, 0x27E, 0xBD, 0x06, 0x205):
                continue
            row, column, style = struct.unpack_from("<HHH", body)
            place = row, column
            if kind == 0xFD:
                grid[place] = texts[struct.unpack_from("<I", body, 6)[0]]
            elif kind == 0x204:
                grid[place] = _texts([body[6:]], 1)[0]
            elif kind == 0xBD:
                for i in range((len(body) - 6) // 6):
                    style, packed = struct.unpack_from("<Hi", body, 4 + 6 * i)
                    grid[row, column + i] = cell_number(_packed_number(packed), dates[style], since_1904)
            elif kind == 0x27E:
                grid[place] = cell_number(_packed_number(struct.unpack_from("<i", body, 6)[0]), dates[style], since_1904)
            elif kind == 0x205 or (kind == 0x06 and body[12:14] == b"\xff\xff"):
                value, is_error = (body[6], body[7]) if kind == 0x205 else (body[8], body[6] == 2)
                if kind == 0x205 or body[6] in (1, 2):  # else the text follows
                    grid[place] = ERROR_TEXTS.get(value, "#N/A") if is_error else "TRUE" if value else "FALSE"
            else:
                grid[place] = cell_number(struct.unpack_from("<d", body, 6)[0], dates[style], since_1904)
        yield name, {k: v for k, v in grid.items() if v}


# ------------------------------------------------------------------- Spark
def sheets_of(content: bytes | None) -> list[tuple[str, Grid]]:
    """(name, grid) of every sheet in order; the bytes decide the format."""
    content = content or b""
    return list(xls_sheets(content) if content.startswith(SIGNATURE) else xlsx_sheets(content))


def read_workbooks(files: DataFrame) -> DataFrame:
    """One row per sheet row of workbooks given as (file_id, content).

    Returns file_id, sheet_idx, row_idx (both from 0), sheet_name, cells and
    error. Rows go on to the last one with a filled cell and are as wide as the
    sheet; empty cells are null. A damaged or missing file gives one row with
    sheet_idx and row_idx -1 and the error ``unreadable``.
    """
    ship_package(files.sparkSession)
    size_batches(files.sparkSession)
    kinds = [pa.int32(), pa.int32(), pa.string(), pa.list_(pa.string()), pa.string()]
    names = ["file_id", "sheet_idx", "row_idx", "sheet_name", "cells", "error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                def rows(found: list[tuple]) -> pa.RecordBatch:
                    owner = batch.column("file_id").take(pa.array([i] * len(found), pa.int32()))
                    return pa.record_batch([owner, *(pa.array(c, k) for c, k in zip(zip(*found), kinds))], names)

                try:
                    sheets = sheets_of(batch.column("content")[i].as_py())
                except DAMAGE:
                    yield rows([(-1, -1, None, None, UNREADABLE)])
                    continue
                for number, (name, grid) in enumerate(sheets):
                    height, width = (max((k[d] for k in grid), default=-1) + 1 for d in (0, 1))
                    for low in range(0, height, ROWS_PER_BATCH):
                        yield rows([(number, r, name, [grid.get((r, c)) for c in range(width)], None)
                                    for r in range(low, min(low + ROWS_PER_BATCH, height))])

    kind = files.schema["file_id"].dataType.simpleString()
    return files.select("file_id", "content").mapInArrow(
        run, f"file_id {kind}, sheet_idx int, row_idx int, sheet_name string, cells array<string>, error string")
