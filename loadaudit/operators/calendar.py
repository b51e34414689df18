"""Batch calendar: dates a job derives from its base date.

Base dates are ``yyyyMMdd`` (daily) or ``yyyyMM`` (monthly) text.  Days are
written ``yyyyMMdd`` and months ``yyyyMM``.  Month ends come from
``last_day``, never from adding months to a day (28 February plus a month
is 28 March).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Months listed in the months-back array of the date dimension.
MONTHS_BACK = 14


def _month(d: Column) -> Column:
    return F.date_format(d, "yyyyMM")


def _day(d: Column) -> Column:
    return F.date_format(d, "yyyyMMdd")


def month_bounds(df: DataFrame, base_col: str = "base_date") -> DataFrame:
    """Month, work date and month bounds of each base date."""
    b = F.col(base_col)
    ym = F.substring(b, 1, 6)
    first = F.to_date(F.concat(ym, F.lit("01")), "yyyyMMdd")
    work = F.when(F.length(F.trim(b)) == 6, F.concat(ym, F.lit("01"))).otherwise(b)
    return df.select(
        b.alias("base_date"),
        ym.alias("yyyymm"),
        work.alias("work_date"),
        F.concat(ym, F.lit("01")).alias("month_start"),
        _day(F.last_day(first)).alias("month_end"),
    )


def offsets(days: DataFrame, day_col: str = "base_date") -> DataFrame:
    """Date dimension of ``yyyyMMdd`` base dates."""
    d = F.to_date(F.col(day_col), "yyyyMMdd")
    month = F.trunc(d, "month")
    return days.select(
        F.col(day_col).alias("base_date"),
        _day(F.date_sub(d, 1)).alias("prev_day"),
        _month(F.add_months(month, 1)).alias("next_month"),
        F.transform(F.sequence(F.lit(1), F.lit(MONTHS_BACK)),
                    lambda i: _month(F.add_months(month, -i))).alias("months_back"),
        _month(F.add_months(month, -24)).alias("back_24"),
        _day(F.add_months(month, -1)).alias("prev_month_start"),
        _day(F.date_sub(month, 1)).alias("prev_month_end"),
        _day(F.date_sub(F.add_months(month, -1), 1)).alias("prev2_month_end"),
    )


def real_days(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` that are 8 digits forming a real date."""
    v = F.col(col)
    parsed = F.when(v.rlike(r"^[0-9]{8}\z"), F.try_to_date(v, "yyyyMMdd"))
    return df.select(v.alias(col)).filter(
        parsed.isNotNull() & (F.date_format(parsed, "yyyyMMdd") == v)
    ).distinct()
