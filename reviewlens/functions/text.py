"""White space, word and sentence expressions that stay inside the JVM.

Review bodies and photo lines are cleaned the way Python's ``str.strip()`` and
``str.split()`` clean text: every Unicode white-space character counts, not just the
ASCII space that Spark's ``trim`` removes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: tab, line feed, vertical tab, form
# feed, carriage return, the four information separators 0x1C-0x1F, space, NEL,
# no-break space, ogham space, the spaces U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The same 29 characters as a plain string, for trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_RUN_PATTERN = rf"{WHITESPACE_CLASS}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove Unicode white space at both ends (Python ``str.strip()``).

    ``trim`` with an explicit character set only looks at the ends of the text, so
    a 60,000-character body costs no more than a short one. Like every expression
    here it refers to its input once, so an input expression is evaluated once.
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c) -> Column:
    """True when the text is empty or only white space."""
    return ustrip(c) == F.lit("")


def split_words(c) -> Column:
    """Cut at runs of Unicode white space and drop empty pieces (``str.split()``)."""
    return F.filter(F.split(_col(c), _RUN_PATTERN, -1), lambda s: s != F.lit(""))


def split_keep_all(c, separator: str) -> Column:
    """Cut at every occurrence of a literal one-character separator, keeping empty
    pieces at either end and in between (Python ``str.split(sep)``)."""
    return F.split(_col(c), "\\" + separator if separator in r".^$|?*+()[]{}\\" else separator, -1)


def full_stop_pieces(c) -> Column:
    """Every piece of the text between full stops, empty pieces included."""
    return split_keep_all(c, ".")


def lower_sentences(c) -> Column:
    """Lower-case the text and cut it at full stops, leaving out empty pieces but
    keeping pieces made only of spaces."""
    return F.array_remove(full_stop_pieces(F.lower(_col(c))), "")


def strip_cr(c) -> Column:
    """Remove one trailing carriage return. Only the last character is looked at;
    pass a column (the input is referred to more than once)."""
    v = _col(c)
    return F.when(v.endswith("\r"), F.substr(v, F.lit(1), F.length(v) - 1)).otherwise(v)


def strip_bom(c) -> Column:
    """Remove a leading byte-order mark. Only the first character is looked at;
    pass a column (the input is referred to more than once)."""
    v = _col(c)
    return F.when(v.startswith("\ufeff"), F.substr(v, F.lit(2))).otherwise(v)
