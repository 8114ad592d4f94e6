"""Upload payloads and column naming of delivered frames.

Browsers deliver uploaded files as data URLs (``data:<type>;base64,<data>``).
The payload is the text after the first comma and must be strict base64;
anything else is an invalid upload rather than silently decoded garbage.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdwise.functions.text import _col

# Strict base64: groups of four alphabet characters, optional final padded group.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
INVALID_UPLOAD = "invalid upload"


def payload_text(c: Column | str) -> Column:
    """Text after the first comma of a data URL, null when there is no comma."""
    v = _col(c)
    pos = F.instr(v, ",")
    return F.when(pos > 0, F.substring(v, pos + 1, F.length(v)))


def payload_bytes(c: Column | str) -> Column:
    """Decoded bytes of a data URL's payload, null when it is not strict base64."""
    text = payload_text(c)
    return F.when(text.rlike(STRICT_BASE64), F.unbase64(text))


def payload_error(c: Column | str) -> Column:
    """'invalid upload' when the payload cannot be decoded, else null."""
    return F.when(payload_bytes(c).isNull(), F.lit(INVALID_UPLOAD))


def find_isin_column(columns: list[str]) -> str:
    """The instrument-code column of a delivered frame, from its column names only.

    Candidates are names containing 'isin' in any case; a name whose letters
    and digits are exactly 'isin' wins, else the first candidate.
    """
    candidates = [c for c in columns if "isin" in c.casefold()]
    if not candidates:
        raise ValueError("no ISIN column")
    for c in candidates:
        if re.sub(r"[^0-9a-z]", "", c.casefold()) == "isin":
            return c
    return candidates[0]
