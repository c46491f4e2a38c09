"""Column expressions over tag maps."""

from __future__ import annotations

from functools import reduce
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag(tags: str | Column, key: str) -> Column:
    """The value of ``key``; NULL when the key is absent or its value is NULL."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return col.getItem(key)


def has_key(tags: str | Column, key: str) -> Column:
    """True when ``key`` is present, whatever its value (NULL included)."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.map_contains_key(col, F.lit(key))


def has_any_key(tags: str | Column, keys: Iterable[str]) -> Column:
    """True when at least one of ``keys`` is present."""
    return reduce(lambda a, b: a | b, [has_key(tags, k) for k in keys])


def lost_any(old_tags: str | Column, new_tags: str | Column, keys: Iterable[str]) -> Column:
    """True when some key is present in ``old_tags`` and has a NULL value in ``new_tags``."""
    return reduce(
        lambda a, b: a | b,
        [has_key(old_tags, k) & tag(new_tags, k).isNull() for k in keys],
    )


def like_pattern(pattern: Column) -> Column:
    """Rewrites a backslash-escaped LIKE pattern into the form Spark accepts.

    A backslash makes the next character literal.  Spark only accepts it before
    ``%``, ``_`` or another backslash, so a needless escape drops the backslash
    and a trailing backslash becomes an escaped (literal) backslash.
    """
    return F.regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)|(\\)\z", "$1$2$3$3")


def like(value: Column, pattern: Column) -> Column:
    """``value LIKE pattern`` with a column pattern: ``%`` any run, ``_`` one
    character, backslash escapes; case-sensitive; NULL when either is NULL."""
    return F.like(value, like_pattern(pattern))


def sorted_entries(tags: str | Column) -> Column:
    """The map's entries sorted by key: equal for equal maps whatever the entry order."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.sort_array(F.map_entries(col))
