"""Job-log queries over ``step_events`` (the call feed) and ``run_log`` (the
stored run summary).

Several reports read the *current summary*: the stored summary with every
call of the feed applied to it by the incremental merge.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadaudit.operators import joblog as L
from loadaudit.operators import loganalytics as A
from loadaudit.operators.compare import keyed_diff
from loadaudit.plans import logjobs
from loadaudit.sources.storage import run_folder
from loadaudit.sources.tables import read_table

# Point in time the summary is rebuilt for: an instant, midnight UTC.
SUMMARY_INSTANT = _dt.datetime(2026, 2, 1, tzinfo=_dt.timezone.utc)
# Wall time the stuck-run check is made at, and the idle hours it allows.
STUCK_AS_OF = "2026-03-02 00:00:00"
STUCK_IDLE_HOURS = 6
# Day the retention job runs, and the days of runs it keeps.
RETENTION_AS_OF = "2027-12-28"
RETENTION_DAYS = 730


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "step_events")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log").select(*L.SUMMARY_COLUMNS)


def current_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary with every call of the feed applied."""
    return L.incremental_merge(_stored(spark, folder), _events(spark, folder))


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return L.enriched_calls(_events(spark, folder))


def log_program_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Area, subject, load type, schema and table of each program and target."""
    return A.program_classes(_events(spark, folder))


def log_rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Calls that cannot be recorded, each with the first reason it fails."""
    return L.rejected_calls(_events(spark, folder))


def log_step_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One detail row per valid call, appended to the detail table."""
    tables = logjobs.LogTables(run_folder(spark, "step_detail"))
    detail = L.step_detail(_events(spark, folder))
    detail.write.mode("append").parquet(tables.detail)
    return logjobs.read_back(spark, tables.detail, detail)


def log_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """A new run summary from a batch of calls, with quarantine and detail."""
    tables = logjobs.LogTables(run_folder(spark, "batch_load"))
    return logjobs.batch_load(spark, _events(spark, folder), tables)


def _staged_store(spark: SparkSession, folder: str, job: str) -> logjobs.LogTables:
    """A job folder whose summary table starts as the stored run summary."""
    tables = logjobs.LogTables(run_folder(spark, job))
    logjobs.store_summary(_stored(spark, folder), tables.summary)
    return tables


def log_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary updated in place by the call feed."""
    tables = _staged_store(spark, folder, "incremental_merge")
    return logjobs.merge_into(spark, _events(spark, folder), tables)


def log_buffered_flush(spark: SparkSession, folder: str) -> DataFrame:
    """Additive bulk merge of the call feed into the stored summary."""
    tables = _staged_store(spark, folder, "buffered_flush")
    return logjobs.flush_into(spark, _events(spark, folder), tables)


def log_call_buffers(spark: SparkSession, folder: str) -> DataFrame:
    """The call feed's valid calls kept as buffers, to be flushed in bulk later."""
    tables = logjobs.LogTables(run_folder(spark, "call_buffers"))
    return logjobs.buffer_into(spark, _events(spark, folder), tables)


def log_table_contention(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that wrote a table while other runs were writing it too."""
    return A.table_contention(current_summary(spark, folder))


def log_error_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of failure: messages of an error number that differ only in numbers or names."""
    return A.error_templates(_calls(spark, folder))


def log_method_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose summary differs between call-by-call and buffered logging, and the columns that do."""
    stored, events = _stored(spark, folder), _events(spark, folder)
    found = keyed_diff(L.incremental_merge(stored, events), L.buffered_flush(stored, events), L.RUN_KEY)
    return found.select(*L.RUN_KEY, F.col("changed_columns").alias("differences"))


def log_staged_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every run as open or closed, kept in one summary table."""
    tables = logjobs.LogTables(run_folder(spark, "staged_runs"))
    return logjobs.staged_load(spark, _events(spark, folder), tables)


def log_step_timing(spark: SparkSession, folder: str) -> DataFrame:
    """One timing row per call, partitioned by the day it was received."""
    tables = logjobs.LogTables(run_folder(spark, "step_timing"))
    return logjobs.record_timing(spark, _events(spark, folder), tables)


def log_retention_write(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary rewritten by run date, keeping 730 days."""
    out = f"{run_folder(spark, 'retention')}/run_summary"
    return logjobs.retain(spark, _stored(spark, folder), out,
                          F.lit(RETENTION_AS_OF).cast("date"), RETENTION_DAYS)


def log_summary_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The summary as it stood at an instant, from calls received by then."""
    instant = F.lit(SUMMARY_INSTANT)
    return L.summary_as_of(_stored(spark, folder), _events(spark, folder), instant)


def log_daily_program_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, outcomes, run time and loaded rows per program and day."""
    return A.daily_program_stats(current_summary(spark, folder))


def log_failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose latest recorded state is a failure."""
    return A.failed_runs(current_summary(spark, folder))


def log_stuck_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs still open long after their last recorded activity."""
    as_of = F.lit(STUCK_AS_OF).cast("timestamp_ntz")
    return A.stuck_runs(current_summary(spark, folder), as_of, STUCK_IDLE_HOURS)


def log_slowest_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten slowest logged steps of each program."""
    return A.slowest_steps(_calls(spark, folder), 10)


def log_step_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of step duration per program step."""
    return A.step_duration_quantiles(_calls(spark, folder))


def log_retried_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Steps logged more than once within a run."""
    return A.retried_steps(_calls(spark, folder))


def log_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Calls that arrived after a later call of the same run, and by how much."""
    return A.late_arrivals(_calls(spark, folder))


def log_duplicate_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls delivered more than once."""
    return A.duplicate_calls(_events(spark, folder))


def log_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Programs that failed three or more runs in a row."""
    return A.failure_streaks(current_summary(spark, folder), 3)


def log_base_date_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose base date is not the usual one for the day they ran."""
    return A.base_date_lag(current_summary(spark, folder))


def log_table_load_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted, deleted, read and rejected per target table and day."""
    return A.table_load_volume(current_summary(spark, folder))


def log_concurrency_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly count of batch runs active at once."""
    return A.concurrency_peak(current_summary(spark, folder))


def log_error_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Error numbers of failed calls, with reach and most common message."""
    return A.error_catalog(_calls(spark, folder))


def log_rerun_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, rounds and the latest outcome per program and base date."""
    return A.rerun_rounds(current_summary(spark, folder))


def log_rowcount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Logged row counts far from what the same program step usually processes."""
    return A.rowcount_outliers(_calls(spark, folder))


def log_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Base dates on which a daily program has no finished run."""
    return A.missing_days(current_summary(spark, folder))


def log_batch_day_close(spark: SparkSession, folder: str) -> DataFrame:
    """How far each batch day is, and the programs it still waits for."""
    return A.batch_day_close(current_summary(spark, folder))


def log_program_runtime_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly run counts and run-time percentiles per program."""
    return A.runtime_trend(current_summary(spark, folder))
