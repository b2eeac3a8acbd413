"""Text parsing rules shared by cleaning, quality reports and the CSV reader."""

from __future__ import annotations

import re
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# and an optional exponent. Text such as 'NaN', 'Infinity', '-', '0x1f' or '1d' does not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# The Unicode White_Space characters: tab, LF, VT, FF, CR, space, NEL, no-break space,
# Ogham space mark, en quad .. hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
    r"\x{205F}\x{3000}]"
)
_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

_PY_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, no-break spaces, CR...)."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def strip_ws_py(s: str) -> str:
    return s.strip(_PY_WHITESPACE)


def utf8_text(c: str | Column) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col_of(c).cast("string"))


def is_decimal(c: str | Column) -> Column:
    return col_of(c).rlike(DECIMAL_PATTERN)


def num(c: str | Column) -> Column:
    """Read a raw measure as a finite double.

    The value loses surrounding spaces and must be a plain decimal number (exponent allowed);
    NULL, blank, other text, NaN, infinities and overflowing values all give 0.
    """
    t = F.trim(col_of(c))
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v).otherwise(F.lit(0.0))


def finite(c: Column) -> Column:
    """A computed number, beyond the range of doubles the largest one of its sign."""
    return F.greatest(F.least(c, F.lit(sys.float_info.max)), F.lit(-sys.float_info.max))


def whole_sum(c: Column) -> Column:
    """Sum of a measure as bigint: exact beyond 2^53, and the largest bigint where it would be more."""
    most = 9_223_372_036_854_775_807
    one = F.greatest(F.least(c, F.lit(9e18)), F.lit(-9e18)).cast("decimal(24,4)")
    return F.greatest(F.least(F.sum(one), F.lit(most)), F.lit(-most)).cast("bigint")


def normalize_name(name: str) -> str:
    """Source header name -> column name: lower case, each run of characters other than
    a-z and 0-9 becomes one '_', and no '_' at either end ('Flow Bytes/s' -> 'flow_bytes_s')."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def normalize_name_col(c: str | Column) -> Column:
    """Column form of :func:`normalize_name`, for names held as data (JSON members, headers)."""
    s = F.regexp_replace(F.lower(col_of(c)), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")
