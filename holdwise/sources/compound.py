"""Streams of a compound file, the container of old workbooks and of mail messages."""

from __future__ import annotations

import struct

import numpy as np

SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")
_LAST = 0xFFFFFFF0  # larger sector numbers end a chain
_NO_ENTRY = 0xFFFFFFFF


def _chain(data: bytes, start: int, table: np.ndarray, width: int, offset: int, size: int | None = None) -> bytes:
    """Contents of the sectors that follow each other from ``start``."""
    parts, at = [], start
    while at < _LAST:
        if len(parts) > len(table) or at >= len(table):
            raise ValueError("broken sector chain")
        parts.append(data[offset + at * width:offset + (at + 1) * width])
        at = int(table[at])
    found = b"".join(parts)
    if len(found) < (size if size is not None else len(parts) * width):
        raise ValueError("cut short")
    return found[:size]


def compound_streams(data: bytes) -> dict[tuple[str, ...], bytes]:
    """Path -> content of every stream; ValueError or struct.error if the file is damaged or cut short."""
    if not data.startswith(SIGNATURE):
        raise ValueError("not a compound file")
    sector, small = (1 << shift for shift in struct.unpack_from("<HH", data, 30))
    directory, _, least, small_table, _, more = struct.unpack_from("<6I", data, 48)
    listed = list(struct.unpack_from("<109I", data, 76))
    seen = 0
    while more < _LAST:
        *further, more = struct.unpack_from(f"<{sector // 4}I", data, sector * (more + 1))
        listed += further
        seen += 1
        if seen * sector > len(data):
            raise ValueError("broken sector list")
    table = np.frombuffer(b"".join(data[sector * (n + 1):sector * (n + 2)] for n in listed if n < _LAST), "<u4")
    entries = _chain(data, directory, table, sector, sector)
    small_sectors = np.frombuffer(_chain(data, small_table, table, sector, sector), "<u4")
    root_start, root_size = struct.unpack_from("<II", entries, 116)
    small_data = _chain(data, root_start, table, sector, sector, root_size)
    streams: dict[tuple[str, ...], bytes] = {}
    waiting, visited = [(struct.unpack_from("<I", entries, 76)[0], ())], set()
    while waiting:
        number, folder = waiting.pop()
        if number == _NO_ENTRY:
            continue
        if number in visited:
            raise ValueError("broken directory")
        visited.add(number)
        at = number * 128
        name_size, kind, _, before, after, child = struct.unpack_from("<HBBIII", entries, at + 64)
        path = (*folder, entries[at:at + max(name_size - 2, 0)].decode("utf-16-le", "replace"))
        waiting += [(before, folder), (after, folder)]
        start, size = struct.unpack_from("<II", entries, at + 116)
        if kind == 1:
            waiting.append((child, path))
        elif kind == 2 and not size:
            streams[path] = b""
        elif kind == 2 and size < least:
            streams[path] = _chain(small_data, start, small_sectors, small, 0, size)
        elif kind == 2:
            streams[path] = _chain(data, start, table, sector, sector, size)
    return streams
