"""Text rules: first names, whole-value pattern matches, truck labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a value (spaces, tabs, line breaks,
# no-break and ideographic spaces), for the trimming first-name rule.
_EDGE_WHITE_SPACE = r"(?U)\A\s+|\s+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_name_sql(name: str | Column) -> Column:
    """Prefix up to and including the first U+0020 space, untrimmed.

    Empty when there is no space; NULL for NULL.  'Maria Clara' -> 'Maria ',
    'Ana' -> '', ' Ana ' -> ' '.
    """
    c = _col(name)
    return c.substr(F.lit(1), F.instr(c, " "))


def trim_white_space(value: str | Column) -> Column:
    """Remove all Unicode white space from both ends."""
    return F.regexp_replace(_col(value), _EDGE_WHITE_SPACE, "")


def first_name_trimmed(name: str | Column) -> Column:
    """Trim Unicode white space, then cut before the first U+0020 space.

    The whole trimmed text when it has no space; '' stays ''; NULL for NULL.
    """
    return F.substring_index(trim_white_space(name), " ", 1)


def full_match(value: str | Column, pattern: str, ignore_case: bool = False) -> Column:
    """True when the whole value matches ``pattern`` (not a substring search).

    ``$`` alone would also accept a trailing line break, so the pattern is
    anchored with ``\\A`` and ``\\z``.  NULL for NULL.
    """
    flags = "(?i)" if ignore_case else ""
    return _col(value).rlike(f"{flags}\\A(?:{pattern})\\z")


def truck_type_label(year: str | Column = "year", make: str | Column = "make",
                     model: str | Column = "model") -> Column:
    """'<year> <make> <model with spaces as underscores>'; NULL when a part is NULL."""
    return F.concat(_col(year).cast("string"), F.lit(" "), _col(make), F.lit(" "),
                    F.replace(_col(model), F.lit(" "), F.lit("_")))


def truck_type_label_missing_space(year: str | Column = "year", make: str | Column = "make",
                                   model: str | Column = "model") -> Column:
    """The same label without the space after the year: the faulty update the
    repair job undoes."""
    return F.concat(_col(year).cast("string"), _col(make), F.lit(" "),
                    F.replace(_col(model), F.lit(" "), F.lit("_")))


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
