"""White-space handling for raw log text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() treats as white space (ASCII blanks and
# separators, NEL, no-break space and the Unicode space separators), derived from the
# Unicode database rather than listed by hand.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space, including tabs, CR and Unicode spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """True when nothing but white space remains (or the text is NULL)."""
    return F.coalesce(strip_ws(text) == F.lit(""), F.lit(True))


def split_lines(body: Column) -> Column:
    """The non-empty, trimmed lines of a text body, in order, as an array.

    The body is split at every line feed; each piece is trimmed of white space
    (so CRLF bodies work) and empty pieces are dropped.
    """
    return F.filter(F.transform(F.split(body, "\n"), strip_ws), lambda s: s != F.lit(""))
