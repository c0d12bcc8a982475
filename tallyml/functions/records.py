"""Column expressions for raw delimited records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of the census record files: a comma and one space.
FIELD_SEP = ", "

# Characters stripped from the end of a raw line: space, tab and CR.
TRAILING_WHITESPACE = " \t\r"

# A plain decimal number: optional '-', digits, optionally '.' and digits.
# Nothing may follow, not even a line terminator, which '$' would allow.
PLAIN_NUMBER = "^-?[0-9]+(\\.[0-9]+)?\\z"

# The marker of a missing value.
MISSING = "?"

# First character of a comment line.
COMMENT_PREFIX = "|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(value: str | Column) -> Column:
    """The line without trailing spaces, tabs and carriage returns."""
    return F.rtrim(_col(value), F.lit(TRAILING_WHITESPACE))


def is_record_line(trimmed: str | Column) -> Column:
    """True for a trimmed line that is neither blank nor a comment."""
    t = _col(trimmed)
    return (F.length(t) > 0) & ~t.startswith(COMMENT_PREFIX)


def split_fields(trimmed: str | Column, sep: str = FIELD_SEP) -> Column:
    """The pieces of a trimmed line cut at every separator, no quoting."""
    return F.split(_col(trimmed), sep, -1)


def field(pieces: str | Column, index: int) -> Column:
    """The 0-based piece ``index``; NULL when the line is shorter."""
    return F.get(_col(pieces), index)


def null_if_missing(piece: str | Column) -> Column:
    """NULL for the missing-value marker, else the piece unchanged."""
    p = _col(piece)
    return F.when(p != MISSING, p)


def plain_number(piece: str | Column) -> Column:
    """DOUBLE for a plain decimal number, NULL for anything else."""
    p = _col(piece)
    return F.when(p.rlike(PLAIN_NUMBER), p.try_cast("double"))


def strip_one_dot(piece: str | Column) -> Column:
    """The piece with one trailing '.' removed (``gt50k.`` becomes ``gt50k``)."""
    p = _col(piece)
    return F.when(p.endswith("."), p.substr(F.lit(1), F.length(p) - 1)).otherwise(p)
