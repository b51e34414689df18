"""Legacy byte widths: ASCII counts one byte, every other code point two.

This is the width model of the legacy double-byte columns, not a real codec:
Hangul, accented letters and emoji all count two.  Widths and slices are built
from Spark expressions (lengths, regular expressions, substrings), so they run
inside whole-stage code generation; only text that already contains the NUL
character, which the slice uses as a marker, folds over its characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ASCII = "[^\\x00-\\x7F]"
_WIDE_GROUP = "([^\\x00-\\x7F])"
# Marker placed after each wide character when slicing (the NUL character).
_MARK = "\u0000"


def byte_width(c: Column) -> Column:
    """Width of ``c``; NULL for NULL and for the empty string."""
    w = F.length(c) + F.regexp_count(c, F.lit(_NON_ASCII))
    return F.when(c.isNotNull() & (F.length(c) > 0), w.cast("int"))


def byte_slice(c: Column, pos: Column | int | None, length: Column | int | None) -> Column:
    """Characters of ``c`` lying wholly within a byte range.

    ``pos`` is 1-based; 0 means 1; a negative position counts from the end
    (``width + pos + 1``) and is clamped to 1.  A NULL ``length`` runs to the
    end; a length of 0 or less, or a start past the end, gives ``''``.  A NULL
    string or position gives NULL.  A character that straddles either edge of
    the range is left out, so the result is never wider than ``length``.
    """
    pos_c = pos if isinstance(pos, Column) else F.lit(pos)
    len_c = length if isinstance(length, Column) else F.lit(length).cast("int")
    width = F.coalesce(byte_width(c), F.lit(0))
    start = (
        F.when(pos_c == 0, F.lit(1))
        .when(pos_c < 0, F.greatest(width + pos_c + 1, F.lit(1)))
        .otherwise(pos_c)
    )
    end = F.when(len_c.isNull(), width).otherwise(start + len_c - 1)
    empty = (len_c.isNotNull() & (len_c <= 0)) | (start > width)

    # All-ASCII rows: bytes are characters, so an ordinary substring is exact.
    ascii_cut = F.substring(c, start, F.greatest(end - start + 1, F.lit(0)))

    # Other rows: give every wide character a marker after it, so positions
    # in the expanded text are byte positions.  Cut there, drop a marker left
    # without its character at the start and a character cut off from its
    # marker at the end, then remove the markers.
    expanded = F.regexp_replace(c, F.lit(_WIDE_GROUP), F.lit("$1" + _MARK))
    cut = F.substring(expanded, start, F.greatest(end - start + 1, F.lit(0)))
    cut = F.regexp_replace(cut, F.lit("^" + _MARK), F.lit(""))
    cut = F.regexp_replace(cut, F.lit(_NON_ASCII + "$"), F.lit(""))
    wide_cut = F.regexp_replace(cut, F.lit(_MARK), F.lit(""))

    # Text that already holds the marker character takes the slower fold.
    chars = F.split(c, "")
    folded = F.aggregate(
        chars,
        F.struct(
            F.lit(0).alias("bytes"),
            F.lit(0).alias("idx"),
            F.lit(0).alias("first"),
            F.lit(0).alias("last"),
            start.cast("int").alias("start"),
            end.cast("int").alias("end"),
        ),
        _step,
    )
    first = folded["first"]
    last = folded["last"]
    folded_cut = F.when(first > 0, F.substring(c, first, last - first + 1)).otherwise(F.lit(""))

    is_ascii = F.length(c) == width
    return (
        F.when(c.isNull() | pos_c.isNull(), F.lit(None).cast("string"))
        .when(empty, F.lit(""))
        .when(is_ascii, ascii_cut)
        .when(F.instr(c, _MARK) > 0, folded_cut)
        .otherwise(wide_cut)
    )


def _step(st: Column, ch: Column) -> Column:
    w = F.when(F.octet_length(ch) == 1, F.lit(1)).otherwise(F.lit(2))
    b = st["bytes"] + 1
    idx = st["idx"] + 1
    inside = (b >= st["start"]) & (b + w - 1 <= st["end"])
    return F.struct(
        (st["bytes"] + w).alias("bytes"),
        idx.alias("idx"),
        F.when(inside & (st["first"] == 0), idx).otherwise(st["first"]).alias("first"),
        F.when(inside, idx).otherwise(st["last"]).alias("last"),
        st["start"].alias("start"),
        st["end"].alias("end"),
    )
