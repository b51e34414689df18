"""Small text helpers shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trim_ws: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"


def trim_ws(c: Column) -> Column:
    """Strip spaces, tabs and line breaks from both ends (Spark's ``trim`` keeps tabs)."""
    return F.btrim(c, F.lit(WHITESPACE))


def norm_name(c: Column) -> Column:
    """Attribute or switch name as compared: trimmed of spaces and upper-cased."""
    return F.upper(F.trim(c))
