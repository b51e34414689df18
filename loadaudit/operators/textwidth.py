"""Legacy byte widths of text columns, applied to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadaudit.functions.sqltext import register_width_functions
from loadaudit.functions.textwidth import byte_slice, byte_width


def byte_lengths(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key`` and the byte width of each column as ``<column>_width``."""
    return df.select(key, *[byte_width(F.col(c)).alias(f"{c}_width") for c in columns])


def byte_fields(df: DataFrame, key: str, fields: dict[str, tuple[str, int, int | None]]) -> DataFrame:
    """``key`` and each named field cut from a column at byte (pos, len)."""
    return df.select(
        key, *[byte_slice(F.col(src), pos, ln).alias(name) for name, (src, pos, ln) in fields.items()]
    )


def width_violations(df: DataFrame, keys: list[str], declared: dict[str, int]) -> DataFrame:
    """One row per (row, column) whose value is wider than the declared width."""
    cells = df.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), byte_width(F.col(c).cast("string")).alias("width"),
                     F.lit(w).alias("declared"))
            for c, w in declared.items()
        ])).alias("cell"),
    )
    return cells.select(*keys, "cell.column_name", "cell.width", "cell.declared").filter(
        F.col("width") > F.col("declared")
    )


def cut_to_widths(df: DataFrame, declared: dict[str, int]) -> DataFrame:
    """``df`` with every wider text cut to its declared width, and the names of the columns cut.

    ``cut_columns`` is sorted.  No character is split; NULL, '' and spaces stay as they are.
    Uses the SQL width functions, which it registers in the session.
    """
    register_width_functions(df.sparkSession)
    wider = {c: F.coalesce(F.expr(f"byte_length_euckr(`{c}`) > {w}"), F.lit(False)) for c, w in declared.items()}
    cut = F.array_compact(F.array(*[F.when(wider[c], F.lit(c)) for c in sorted(declared)]))
    values = [F.when(wider[c], F.expr(f"substrb_euckr(`{c}`, 1, {declared[c]})")).otherwise(F.col(c)).alias(c)
              if c in declared else F.col(c) for c in df.columns]
    return df.select(*values, cut.alias("cut_columns"))
