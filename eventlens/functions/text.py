"""Column expressions on text: cleaning, labels, URL keys and search patterns.

All of them are built-in Spark expressions, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from scraped field values: tab, line feed, carriage
# return and the no-break space. Other spaces are kept, and nothing is trimmed.
VALUE_JUNK_CHARS = "\t\n\r\u00a0"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """``''`` becomes NULL; everything else (including blanks) is kept."""
    return F.nullif(col_(c), F.lit(""))


def null_to_empty(c: Column | str) -> Column:
    return F.coalesce(col_(c).cast("string"), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """NULL when the text is empty after trimming spaces."""
    c = col_(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def clean_value(c: Column | str) -> Column:
    """Scraped value: drop tab, LF, CR and no-break space; ``''`` becomes NULL."""
    return empty_to_null(F.translate(col_(c), VALUE_JUNK_CHARS, ""))


def normalise_label(c: Column | str) -> Column:
    """Field label to column-like name, in this order: spaces to ``_``,
    lower case, drop ``_(if_any)``, drop ``-``."""
    s = F.replace(col_(c), F.lit(" "), F.lit("_"))
    s = F.lower(s)
    s = F.replace(s, F.lit("_(if_any)"), F.lit(""))
    return F.replace(s, F.lit("-"), F.lit(""))


def url_page_key(url: Column | str) -> Column:
    """Page key of an event URL: pieces 3 and 4 of the ``/``-split URL and the
    second ``=``-piece of the last ``/``-piece, joined by ``-``.

    NULL when the URL has fewer than five pieces or its last piece has no ``=``.
    """
    parts = F.split(col_(url), "/", -1)
    last = F.element_at(parts, -1)
    eq = F.split(last, "=", -1)
    ok = (F.size(parts) >= 5) & (F.size(eq) >= 2)
    return F.when(ok, F.concat_ws("-", F.get(parts, 3), F.get(parts, 4), F.get(eq, 1)))


def like_contains_pattern(term: Column | str) -> Column:
    """A LIKE pattern matching ``term`` anywhere, lower-cased.

    ``%`` and ``_`` in the term keep their wildcard meaning; a backslash is
    literal, so it is doubled for LIKE's default escape character.
    """
    t = F.lower(col_(term))
    t = F.replace(t, F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), t, F.lit("%"))


def has_wildcard(term: Column | str) -> Column:
    t = col_(term)
    return F.contains(t, F.lit("%")) | F.contains(t, F.lit("_"))


def html_escape(c: Column | str) -> Column:
    """Escape text for HTML bodies (``&``, ``<``, ``>``, quotes); NULL becomes ``''``."""
    s = null_to_empty(c)
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        s = F.replace(s, F.lit(a), F.lit(b))
    return s
