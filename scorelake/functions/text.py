"""Text expressions.

Silver trims only U+0020 (Spark's ``trim``), while header names and numbers
are stripped of every Unicode white-space character, as a spreadsheet user
would expect. Both are expressed as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.profile import DEFAULT_PROFILE

# Unicode white space: Java's \s plus the other characters Python's
# str.isspace() accepts (NEL, no-break space, the U+2000 block, separators,
# ideographic space and the information separators U+001C-U+001F).
WHITESPACE_CLASS = (
    r"[\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\u001c-\u001f]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def clean_key(c: Column | str, unknown: str = DEFAULT_PROFILE.unknown) -> Column:
    """Silver's cleaning of a key column: trim U+0020, lower-case, and turn
    NULL or empty text into the unknown marker."""
    lowered = F.lower(F.trim(_col(c)))
    return F.when(lowered.isNull() | (lowered == F.lit("")), F.lit(unknown)).otherwise(lowered)


def strip_unicode(c: Column | str) -> Column:
    """Strip outer Unicode white space (tabs, no-break spaces, line breaks)."""
    return F.regexp_replace(
        _col(c), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""
    )


def is_blank_text(c: Column | str) -> Column:
    """Non-empty text made only of Unicode white space."""
    return (F.length(_col(c)) > 0) & _col(c).rlike(rf"^{WHITESPACE_CLASS}+$")


def normalize_name(c: Column | str, drop: tuple[str, ...] = DEFAULT_PROFILE.drop_from_names) -> Column:
    """Header text to a column name: lower-case; space, '/' and '-' to '_';
    delete the year everywhere; strip outer underscores."""
    out = F.translate(F.lower(_col(c)), " /-", "___")
    for token in drop:
        out = F.replace(out, F.lit(token), F.lit(""))
    return F.regexp_replace(out, r"^_+|_+$", "")


def indicator_code(c: Column | str) -> Column:
    """Text before the first space (all of it when there is none)."""
    return F.substring_index(_col(c), " ", 1)
