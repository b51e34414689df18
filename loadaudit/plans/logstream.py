"""Streaming log jobs: the call feed read as a stream into summary and detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadaudit.operators import joblog as L
from loadaudit.sources.storage import run_folder, table_exists
from loadaudit.sources.tables import read_table, stream_table
from loadaudit.streaming import hourly as H
from loadaudit.streaming import logstream as S


def run_stream(spark: SparkSession, folder: str, job: str) -> tuple[S.StreamTables, DataFrame]:
    """Stream every call of the feed through the pipeline, from the stored summary."""
    tables = S.StreamTables(run_folder(spark, job))
    start = read_table(spark, folder, "run_log").select(*L.SUMMARY_COLUMNS)
    query = S.start_log_stream(spark, stream_table(spark, folder, "step_events"), start, tables)
    query.awaitTermination()  # until all input is processed; raises what stopped the stream
    return tables, start


def log_stream_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The run summary kept current by the streamed call feed."""
    tables, _ = run_stream(spark, folder, "stream_merge")
    return S.read_summary(spark, tables)


def log_stream_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Step detail of the streamed call feed, each call once.

    The stream stores each applied call; which time a row shows as elapsed
    depends on its run's first call, which may come late, and is settled here.
    """
    tables, start = run_stream(spark, folder, "stream_detail")
    return S.read_detail(spark, tables, start)


def log_stream_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, failures and rows per hour and area of the streamed call feed."""
    tables = H.HourlyTables(run_folder(spark, "stream_hourly_load"))
    H.start_hourly_load(stream_table(spark, folder, "step_events"), tables).awaitTermination()
    if not table_exists(spark, tables.load):  # no valid call
        return H.hourly_load(H.calls_by_hour(read_table(spark, folder, "step_events").limit(0))).drop("day")
    return H.read_hourly_load(spark, tables)
