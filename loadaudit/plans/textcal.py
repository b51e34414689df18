"""Byte-width and batch-calendar jobs over the logged text and base dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadaudit.operators import calendar as C
from loadaudit.operators import joblog as L
from loadaudit.operators import textwidth as W
from loadaudit.plans.joblog import current_summary
from loadaudit.sources.tables import read_table

# Text columns of the call feed measured in legacy bytes.
WIDTH_COLUMNS = ["program_name", "target", "step_name", "error_msg"]
# Fields cut from the call feed: name -> (column, byte position, byte length).
BYTE_FIELDS = {
    "name_head": ("program_name", 1, 12),
    "name_tail": ("program_name", -8, 8),
    "name_rest": ("program_name", 13, None),
    "title_mid": ("step_name", 4, 6),
}
# Declared legacy widths of the run-summary text columns.
DECLARED_WIDTHS = {
    "area": 10, "subject": 5, "load_type": 3, "program_id": 100, "base_date": 8,
    "schema_name": 5, "table_name": 200, "step_no": 3, "run_elapsed": 6, "round": 2,
    "result_code": 2, "finished": 1, "error_no": 200, "error_msg": 1000,
}


def text_byte_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy byte widths of the logged text columns, one row per call."""
    calls = L.calls_once(read_table(spark, folder, "step_events"))
    return W.byte_lengths(calls, "seq", WIDTH_COLUMNS)


def text_byte_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Logged names cut at legacy byte positions, one row per call."""
    calls = L.calls_once(read_table(spark, folder, "step_events"))
    return W.byte_fields(calls, "seq", BYTE_FIELDS)


def text_width_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Current-summary values wider than their declared legacy widths."""
    return W.width_violations(current_summary(spark, folder), L.RUN_KEY, DECLARED_WIDTHS)


def log_legacy_export(spark: SparkSession, folder: str) -> DataFrame:
    """The current summary with its texts cut to the declared widths, for loading into the legacy database."""
    return W.cut_to_widths(current_summary(spark, folder), DECLARED_WIDTHS)


def _base_dates(spark: SparkSession, folder: str) -> DataFrame:
    calls = L.valid_calls(read_table(spark, folder, "step_events"))
    return calls.select("base_date").filter(F.col("base_date").isNotNull()).distinct()


def calendar_month_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Month, work date and month bounds of every logged base date."""
    return C.month_bounds(_base_dates(spark, folder))


def calendar_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The batch date dimension of every logged work date."""
    bounds = C.month_bounds(_base_dates(spark, folder))
    return C.offsets(C.real_days(bounds, "work_date").withColumnRenamed("work_date", "base_date"))
