"""Text expressions for the tab-separated export.

All of them are built-in Spark expressions, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.split() treat as whitespace:
# ASCII tab, line feed, vertical tab, form feed, carriage return, the four
# information separators 0x1C-0x1F, space, next line 0x85, no-break space
# 0xA0, ogham space 0x1680, the spaces 0x2000-0x200A, line and paragraph
# separators 0x2028 and 0x2029, narrow no-break space 0x202F, medium
# mathematical space 0x205F and ideographic space 0x3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A regular-expression class for one whitespace character of the set above.
_WS_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
WHITESPACE_RUN = _WS_CLASS + "+"

FIELD_SEPARATOR = "\t"
LIST_SEPARATOR = ";"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing whitespace, as Python's ``str.strip()``."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def split_fields(line: Column) -> Column:
    """Strip the whole line, then split it on tabs, keeping empty fields."""
    return F.split(strip(line), FIELD_SEPARATOR, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) stripped, or null when the line is shorter."""
    return strip(F.get(fields, index))


def split_list(value: Column) -> Column:
    """Split a ``;``-separated list and strip every element.

    The plain separator and a lambda are several times faster than a pattern
    of the separator with the whitespace around it, which is tried at each
    character.  A missing field (null) gives null; an empty field gives one
    empty element.
    """
    return F.transform(F.split(value, LIST_SEPARATOR, -1), strip)


def name_tokens(name: Column) -> Column:
    """Whitespace-separated tokens of a name, as Python's ``str.split()``."""
    stripped = strip(name)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, WHITESPACE_RUN, -1)
    )


def first_name(tokens: Column) -> Column:
    """First token of a name of at least two tokens, else null."""
    return F.when(F.size(tokens) >= 2, F.get(tokens, 0))


def last_name(tokens: Column) -> Column:
    """The other tokens of a name of at least two tokens, joined by single spaces."""
    return F.when(
        F.size(tokens) >= 2, F.array_join(F.slice(tokens, 2, F.size(tokens)), " ")
    )


def full_name(first: Column | str, last: Column | str) -> Column:
    """FirstName, one space, LastName; null when either part is null."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)
