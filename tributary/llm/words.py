"""Word splitting shared by the text operators, in Python and as a column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes; none for null.

    ``bytes.split`` cuts at exactly the six ASCII white-space characters.
    """
    return text.encode("utf-8", "surrogatepass").split() if text else []


def fold_ascii(text: str) -> bytes:
    """UTF-8 bytes with A-Z lower-cased and every other character unchanged."""
    return text.encode("utf-8", "surrogatepass").lower()


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
