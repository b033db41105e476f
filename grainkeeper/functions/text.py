"""Normalization helpers for user-entered text."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from grainkeeper.functions.columns import as_column


def _build_accent_map() -> dict[str, str]:
    """Map each accented or stroked lowercase Latin letter to its base letter."""
    accent_map = {}
    for code_point in range(0x00C0, 0x0250):
        name = unicodedata.name(chr(code_point), "")
        if match := re.match(r"LATIN SMALL LETTER ([A-Z]) WITH ", name):
            accent_map[chr(code_point)] = match[1].lower()
    return accent_map


_ACCENT_MAP = _build_accent_map()


def trimmed_lower(text: str | Column) -> Column:
    """Trim leading and trailing spaces (U+0020 only) and lowercase using Unicode rules."""
    return F.lower(F.trim(as_column(text)))


def is_not_blank(text: str | Column) -> Column:
    """Return true unless the value is null, empty or only spaces."""
    return F.coalesce(F.trim(as_column(text)) != "", F.lit(False))


def normalize_case_and_accents(text: str | Column) -> Column:
    """Lowercase and strip accents so that composed and decomposed Unicode forms compare equal."""
    without_marks = F.regexp_replace(F.lower(as_column(text)), r"\p{M}", "")
    return F.translate(
        without_marks, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )


def words(text: str | Column) -> Column:
    """Split text into alphabetic tokens, in order. Digits and punctuation act as delimiters."""
    return F.regexp_extract_all(as_column(text), F.lit(r"\p{L}+"), 0)
