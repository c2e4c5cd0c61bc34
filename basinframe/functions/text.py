"""String expressions for names and free text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_case(text: Column) -> Column:
    """Convert to upper case using Unicode rules. Plain ``upper`` depends on the JVM locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string collate UTF8_BINARY")


def fold_name(text: Column) -> Column:
    """Upper-case a name and strip acute accents. ``Ñ`` and ``Ü`` remain distinct letters."""
    return F.translate(upper_case(text), "ÁÉÍÓÚ", "AEIOU")


def strip_space(text: Column) -> Column:
    """Strip surrounding Unicode whitespace. ``trim`` would leave tabs and no-break spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the literal substrings. Null text returns false."""
    has_match = reduce(
        or_, (text.contains(substring) for substring in substrings), F.lit(False)
    )
    return F.coalesce(has_match, F.lit(False))


def tokens(text: Column) -> Column:
    """Split text into whitespace-delimited tokens."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)
