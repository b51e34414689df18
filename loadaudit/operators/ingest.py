"""Ingest and reshaping: headed CSV exports and parameterised queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_clean_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headed UTF-8 CSV export as clean text records.

    The byte-order mark is dropped, blank and all-space lines and comment
    lines (``#`` after leading spaces) are skipped, header names and values
    are trimmed, columns with an empty header are dropped, every value is
    text, and an empty value becomes ''.  Quotes within quoted values are doubled.
    ``multi_line`` allows line breaks in them, at the price of reading each
    file in one task.
    """
    raw = (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    named = [(c, c.lstrip("﻿").strip()) for c in raw.columns]
    keep = [(src, dst) for src, dst in named if dst and not _unnamed(src, raw.columns)]
    first = keep[0][0]
    values = [F.col(f"`{src}`") for src, _ in keep]
    blank = reduce(lambda a, b: a & b, [F.coalesce(F.trim(v), F.lit("")) == "" for v in values])
    comment = F.coalesce(F.col(f"`{first}`").rlike("^\\s*#"), F.lit(False))
    cleaned = raw.filter(~blank & ~comment)
    return cleaned.select(
        *[F.coalesce(F.trim(F.col(f"`{src}`")), F.lit("")).alias(dst) for src, dst in keep]
    )


def _unnamed(name: str, columns: list[str]) -> bool:
    # Spark names a column with an empty header _c<position>.
    return name == f"_c{columns.index(name)}"


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write records as JSON lines, one object per line."""
    df.write.mode("overwrite").json(path)


def bound_query(spark: SparkSession, sql: str, params: dict[str, object]) -> DataFrame:
    """Run ``sql`` with named parameters bound as values or identifiers.

    Values never become SQL text: ``:name`` binds a value and
    ``IDENTIFIER(:name)`` a table name, so a value holding quotes or SQL
    matches nothing and runs nothing.
    """
    return spark.sql(sql, args=params)


CALLS_PER_PROGRAM_SQL = """
SELECT program_id, count(*) AS calls
FROM IDENTIFIER(:tbl)
WHERE base_date = :base_dt
GROUP BY program_id
"""
