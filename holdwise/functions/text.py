"""Text cleanup expressions.

Spark's default ``trim`` removes only ASCII spaces, while report cells carry
ideographic spaces (U+3000), no-break spaces and other Unicode white space.
Trimming therefore passes the full set of Unicode white-space characters to
``trim`` (a character-set trim, no regular expression); removing white space
inside text uses a regular-expression class of the same characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: ASCII controls
# 09-0D and 1C-1F, space, NEL, no-break space, ogham space mark, the
# U+2000..U+200A spaces, line and paragraph separators, narrow no-break
# space, medium mathematical space and the ideographic space.
WHITESPACE_CLASS = (r"\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")
EDGE_WHITESPACE = rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
ANY_WHITESPACE = rf"[{WHITESPACE_CLASS}]"

# The same characters as a plain string, for the character-set trim.
WHITESPACE_CHARS = "".join(
    chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
                     *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (null stays null)."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with empty results turned into null."""
    return F.nullif(ustrip(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the text is null or empty after trimming."""
    return F.coalesce(ustrip(c), F.lit("")) == F.lit("")


def key_text(c: Column | str) -> Column:
    """Trimmed text with null read as '' (for key comparison)."""
    return F.coalesce(ustrip(c), F.lit(""))


def strip_label(c: Column | str) -> Column:
    """Label text: every full-width and ASCII colon removed, then trimmed."""
    return ustrip(F.translate(_col(c), "：:", ""))
