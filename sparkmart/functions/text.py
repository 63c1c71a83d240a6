"""Text functions: tag lists, YES/NO flags and blank handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_tag_list(c: Column | str) -> Column:
    """Split a tag text such as ``<a><b>`` into its items.

    Every ``<`` is removed together with any white space before it; ``>`` and ``,``
    both separate items; empty items are dropped.  ``'<a> <b>'``, ``'<a,b>'`` and
    ``'<a><b>'`` all give ``[a, b]``; text without brackets is one item; NULL stays NULL.
    """
    stripped = F.regexp_replace(_col(c), r"\s*<", "")
    return F.array_remove(F.split(stripped, "[>,]"), "")


def yes_no_flag(condition: Column) -> Column:
    """'YES' when the condition holds, otherwise 'NO'; never NULL."""
    return F.when(condition, F.lit("YES")).otherwise(F.lit("NO"))


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL; white space is kept as it is."""
    return F.nullif(_col(c), F.lit(""))
