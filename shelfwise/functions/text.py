"""Column expressions for the catalog dump's line grammar.

Every helper returns a built-in Spark ``Column`` so that parsing stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.strip()`` and ``str.isspace()`` define it, by
# code point: tab to carriage return, the separators U+001C to U+001F, space,
# U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F
# and U+3000 (ideographic space).
WS_CODEPOINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WS_CHARS = "".join(chr(c) for c in WS_CODEPOINTS)
WS_CLASS = "[" + "".join(f"\\x{{{c:X}}}" for c in WS_CODEPOINTS) + "]"
NON_WS_CLASS = "[^" + WS_CLASS[1:]

# Line prefixes, tested on the lower-cased stripped line in this order.
OPEN_PREFIX = "id:"
ASIN_PREFIX = "asin:"
TITLE_PREFIX = "title:"
GROUP_PREFIX = "group:"
SALESRANK_PREFIX = "salesrank:"
SIMILAR_PREFIX = "similar:"
SUMMARY_PREFIX = "reviews: total:"

# One category path node: a pipe, a name without pipe or opening bracket,
# then the category's numeric id in brackets.
PATH_NODE_PATTERN = r"\|([^|\[]+)\[([0-9]+)\]"

# The review summary line: totals, downloaded count and declared average.
SUMMARY_PATTERN = (
    "(?i)reviews:{ws}+total:{ws}+([0-9]+){ws}+downloaded:{ws}+([0-9]+)"
    "{ws}+avg{ws}rating:{ws}+([0-9.]+)"
).format(ws=WS_CLASS)

# A review line: date, the format's own spelling "cutomer" with an optional
# colon, the customer id, then rating, votes and helpful counts.
REVIEW_PATTERN = (
    "(?i)^{ws}*([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){ws}+cutomer:?{ws}*({nws}+)"
    "{ws}+rating:{ws}*([0-9]+){ws}+votes:{ws}*([0-9]+){ws}+helpful:{ws}*([0-9]+)"
).format(ws=WS_CLASS, nws=NON_WS_CLASS)

# A number as Python's float() accepts it when built from digits and dots.
DECIMAL_TEXT_PATTERN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

INT_MAX_TEXT = "2147483647"


def strip_ws(c: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces and CR included."""
    return F.trim(c, F.lit(WS_CHARS))


def after_first_colon(c: Column) -> Column:
    """The stripped text after the first colon (the line is known to hold one)."""
    return strip_ws(c.substr(F.instr(c, ":") + 1, F.length(c)))


def is_ascii_digits(c: Column) -> Column:
    return c.rlike("^[0-9]+$")


def digits_exceed_int(c: Column) -> Column:
    """True when a string of ASCII digits is larger than the int maximum."""
    t = F.regexp_replace(c, "^0+", "")
    return (F.length(t) > 10) | ((F.length(t) == 10) & (t > F.lit(INT_MAX_TEXT)))


def digits_to_int(c: Column) -> Column:
    """Integer value of an ASCII digit string, NULL when not digits or beyond int."""
    return F.when(is_ascii_digits(c) & ~digits_exceed_int(c), c.try_cast("int"))


def signed_int_text(c: Column) -> Column:
    """True when the text is an optionally signed ASCII integer."""
    return c.rlike("^[+-]?[0-9]+$")


def ws_tokens(c: Column) -> Column:
    """Split on runs of white space, as Python's ``str.split()`` does."""
    return F.split(strip_ws(c), WS_CLASS + "+")
