"""Text expressions shared by the category and document rules.

The source data follows Python string semantics: ``strip()`` removes every
character for which ``str.isspace()`` holds, and ``int()`` reads decimal digits
of any script.  Spark's ``trim`` removes only ASCII spaces and its casts read
only ASCII digits, so both rules are rebuilt here as JVM-side expressions
(``regexp_replace`` and ``translate``) generated from the Unicode tables.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _char_class(code_points: list[int]) -> str:
    """A regex character class listing the code points as ranges."""
    ranges: list[tuple[int, int]] = []
    for cp in sorted(code_points):
        if ranges and cp == ranges[-1][1] + 1:
            ranges[-1] = (ranges[-1][0], cp)
        else:
            ranges.append((cp, cp))
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:x}}}" if lo == hi else f"\\x{{{lo:x}}}-\\x{{{hi:x}}}")
    return "[" + "".join(parts) + "]"


#: Every code point Python's ``str.isspace()`` accepts, as a regex class that
#: both Java regexes and RE2 understand.
WHITESPACE_CLASS = _char_class([cp for cp in range(sys.maxunicode + 1) if chr(cp).isspace()])

_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, like ``str.strip()``."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _STRIP_PATTERN, "")


def _decimal_digits() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp >= 0x80 and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


#: Non-ASCII decimal digits (Unicode category Nd) and their ASCII values.
NON_ASCII_DIGITS, NON_ASCII_DIGIT_VALUES = _decimal_digits()


def ascii_digits(col: Column) -> Column:
    """Map decimal digits of every script to ``0``-``9`` so casts can read them."""
    return F.translate(col, NON_ASCII_DIGITS, NON_ASCII_DIGIT_VALUES)


def null_if_empty(col: Column) -> Column:
    return F.when(col == F.lit(""), F.lit(None)).otherwise(col)
