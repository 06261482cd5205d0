"""Text expressions shared by the catalog, profile and prompt code. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the fields of a scheme's combined search text.
COMBINED_SEPARATOR = " | "

# Suffixes appended to a profile's occupation and state to form its search text.
FILTERED_QUERY_SUFFIX = "government scheme benefits"
DIRECT_QUERY_SUFFIX = "government scheme"

# Unicode white space, no-break space included (Java's \s alone misses it).
UNICODE_WHITESPACE = r"(?U)\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def combine_text(*cols: str | Column, sep: str = COMBINED_SEPARATOR) -> Column:
    """Join columns with ``sep``, skipping nulls but keeping empty strings."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def truncate(c: str | Column, n: int) -> Column:
    """The first ``n`` code points, no ellipsis; null stays null."""
    return F.substring(_col(c), 1, n)


def shorten(c: str | Column, width: int) -> Column:
    """Text of more than ``width`` code points cut to that length, its last three being '...'."""
    cut = F.substring(F.concat(truncate(c, max(width - 3, 0)), F.lit("...")), 1, width)
    return F.when(F.char_length(_col(c)) > width, cut).otherwise(_col(c))


def trim_unicode(c: str | Column) -> Column:
    """Text without leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def blank_if_null(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def profile_query(occupation: str | Column, state: str | Column, suffix: str) -> Column:
    """Occupation, state and a fixed suffix joined by single spaces; nulls read as ''."""
    return F.concat_ws(" ", blank_if_null(occupation), blank_if_null(state), F.lit(suffix))


def income_text(income: str | Column) -> Column:
    """Income truncated toward zero and written in plain digits (80000.5 -> '80000', 1.5E7 -> '15000000')."""
    return _col(income).try_cast("bigint").cast("string")


def profile_keywords(occupation, state, category, gender, income, min_length: int = 4) -> Column:
    """Lower-cased words of the profile's fields that are at least ``min_length`` characters long.

    Fields are joined with spaces (nulls omitted), split on runs of Unicode white space, and words
    shorter than ``min_length`` dropped; order and repeats are kept.
    """
    joined = F.concat_ws(" ", _col(occupation), _col(state), _col(category), _col(gender), income_text(income))
    words = F.split(F.lower(joined), UNICODE_WHITESPACE)
    return F.filter(words, lambda w: F.length(w) >= min_length)


def keyword_in_texts(keyword: Column, *lowered_texts: Column) -> Column:
    """True when ``keyword`` is a substring of any of the (already lower-cased, non-null) texts."""
    cond = None
    for t in lowered_texts:
        term = F.instr(t, keyword) > 0
        cond = term if cond is None else (cond | term)
    return cond


def first_line(c: str | Column) -> Column:
    """Text up to, not including, its first line break (LF or CR)."""
    return F.regexp_extract(_col(c), r"^([^\r\n]*)", 1)


def normalize_token(c: str | Column) -> Column:
    """Trimmed, lower-cased value; null stays null."""
    return F.lower(F.trim(_col(c)))


def is_blank(c: str | Column) -> Column:
    """True when the text is empty or only Unicode white space (null stays null)."""
    return _col(c).rlike(r"(?U)^\s*$")
