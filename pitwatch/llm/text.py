"""Column expressions and row keys that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words: the blank and the five controls from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]"
WORDS = r"[^\x20\x09-\x0D]+"


def whole_text(text: str | Column) -> Column:
    """The text, a missing one as the empty string."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def without_blanks(text: str | Column) -> Column:
    """The text without any blank character."""
    return F.regexp_replace(whole_text(text), f"{BLANKS}+", "")


def count_words(text: str | Column) -> Column:
    """Number of words; 0 for a missing text."""
    return F.regexp_count(whole_text(text), F.lit(WORDS)).cast("long")


def text_key(text: str | Column) -> Column:
    """A 64-bit hash that, beside the id, tells rows apart whose ids are missing or repeated.

    Rows that agree in both hold the same document, so any result for one holds for the other.
    """
    return F.xxhash64(whole_text(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
