"""Hourly load per area, kept current while logging calls stream in.

A call belongs to the wall-clock hour of its step's end.  Calls that arrive more
than ``LATE_HOURS`` after it are listed in a table of their own and only counted
as late.  Whether a call is late depends on its own two times, so a wrong time
far in the future makes no other call late, and the result doesn't depend on how
the stream was cut into batches.

Each micro-batch adds its new calls to a ledger and builds the days that these
belong to anew from it.  All writes replace what an earlier try of the same
batch wrote, so stops and replays count nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadaudit.functions.timefmt import hour_start
from loadaudit.operators import joblog as L
from loadaudit.sources.storage import table_exists, write_partitioned

LATE_HOURS = 1


@dataclass(frozen=True)
class HourlyTables:
    root: str

    @property
    def ledger(self) -> str:
        """Every call once, with its hour and whether it is late."""
        return f"{self.root}/hourly_calls"

    @property
    def late(self) -> str:
        return f"{self.root}/late_calls"

    @property
    def load(self) -> str:
        return f"{self.root}/hourly_load"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def calls_by_hour(events: DataFrame) -> DataFrame:
    """Valid calls with ``hour_start``, its ``day`` and ``late``."""
    received = F.convert_timezone(None, F.lit("Asia/Seoul"), F.col("received_at"))
    late = F.coalesce(received > F.col("step_end") + F.expr(f"INTERVAL {LATE_HOURS} HOUR"), F.lit(False))
    hour = hour_start(F.coalesce(F.col("step_end"), received))
    return L.enriched_calls(events).select(
        "seq", *L.RUN_KEY, "area", "step_end", "received_at", "result_code", *L.COUNT_COLUMNS,
        hour.alias("hour_start"), F.to_date(hour).alias("day"), late.alias("late"))


def hourly_load(calls: DataFrame) -> DataFrame:
    """Calls, failures and rows per hour and area, without late calls, and the number of those."""
    def total(value: Column) -> Column:
        return F.sum(F.when(~F.col("late"), value).otherwise(F.lit(0))).cast("bigint")
    return calls.groupBy("day", "hour_start", "area").agg(
        total(F.lit(1)).alias("calls"), total((F.col("result_code") == "99").cast("int")).alias("failed_calls"),
        *[total(F.col(c)).alias(c) for c in L.COUNT_COLUMNS], F.count_if("late").alias("late_calls"))


class HourlyLoad:
    """The ``foreachBatch`` function of the hourly load."""

    def __init__(self, tables: HourlyTables):
        self.tables = tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, tables = batch.sparkSession, self.tables
        calls = calls_by_hour(batch).persist()
        try:
            days = [r.day for r in calls.select("day").distinct().collect()]
            of_days = F.col("day").isin(days)
            new = calls
            if table_exists(spark, tables.ledger):
                before = spark.read.parquet(tables.ledger).filter(of_days & (F.col("batch_id") < batch_id))
                new = calls.join(before.select("seq"), "seq", "left_anti")
            new = new.withColumn("batch_id", F.lit(batch_id))
            for rows, path in ((new, tables.ledger), (new.filter("late").drop("late"), tables.late)):
                rows.repartitionByRange("day", "seq").write.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path)
        finally:
            calls.unpersist()
        if days:
            ledger = spark.read.parquet(tables.ledger).filter(of_days & (F.col("batch_id") <= batch_id))
            write_partitioned(hourly_load(ledger), tables.load, "day", ("hour_start", "area"), dynamic=True)


def start_hourly_load(source: DataFrame, tables: HourlyTables):
    """Process what ``source`` has and stop; a later start resumes from the checkpoint."""
    return source.writeStream.foreachBatch(HourlyLoad(tables)).option(
        "checkpointLocation", tables.checkpoint).trigger(availableNow=True).start()


def read_hourly_load(spark: SparkSession, tables: HourlyTables) -> DataFrame:
    return spark.read.parquet(tables.load).drop("day")
