"""String functions: splitting, substitution, white-space handling and hash buckets."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# White space as the jobs define it: space, tab, carriage return, line feed.
WHITESPACE_CLASS = "[ \\t\\r\\n]"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def translate_chars(col: ColumnLike, source: str, target: str) -> Column:
    """Character-for-character substitution; characters of ``source`` beyond ``target``'s
    length are deleted."""
    return F.translate(_col(col), source, target)


def regex_replace(col: ColumnLike, pattern: str, replacement: str) -> Column:
    """Replace every match of a Java regular expression."""
    return F.regexp_replace(_col(col), pattern, replacement)


def split_text(col: ColumnLike, sep: str) -> Column:
    """Split on a literal separator; empty tokens are kept."""
    return F.split(_col(col), re.escape(sep), -1)


def tokens(col: ColumnLike, sep: str = " ") -> Column:
    """Split on a literal separator and drop empty tokens."""
    return F.filter(split_text(col, sep), lambda t: t != F.lit(""))


def is_blank(col: ColumnLike) -> Column:
    """True when the text is empty or only white space (space, tab, CR, LF)."""
    return _col(col).rlike(f"^{WHITESPACE_CLASS}*\\z")


def collapse_whitespace(col: ColumnLike) -> Column:
    """Runs of white space become one space; leading and trailing spaces are removed."""
    return F.btrim(F.regexp_replace(_col(col), f"{WHITESPACE_CLASS}+", " "), F.lit(" "))


def md5_bucket(value: Column, buckets: int) -> Column:
    """First 8 hex digits of md5 of ``value``'s UTF-8 bytes as an integer, modulo ``buckets``.

    Independent of partitioning and of the engine: DuckDB and Python's hashlib agree.
    """
    return F.pmod(F.conv(F.substring(F.md5(value), 1, 8), 16, 10).cast("bigint"), F.lit(buckets)).cast("int")
