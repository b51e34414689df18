"""Keep the run summary and step detail current as logging calls stream in.

Each micro-batch (``foreachBatch``) does three writes, all keyed by what they
contain so that a replayed batch rewrites the same bytes:

1. The *call ledger*: the batch's valid calls not applied before, enriched,
   written by run date to partition ``batch_id=<id>`` (overwritten on replay).  A call is
   new if its seq is above its run's starting ``last_seq`` in the stored
   summary and no earlier batch's ledger holds it.  The ledger is the step
   detail table: one row per applied call.
2. Quarantine: the batch's invalid calls, partition ``batch_id=<id>``.
3. The summary: the run dates on which the batch's runs started are built anew
   from the starting summary plus the ledger and take the place of the old
   ones.  Nothing is read from a partition that is being replaced, so a stop
   at any point loses nothing and a replay is harmless, and a late call
   (lower seq than calls already applied) counts while the last-call fields
   still come from the highest seq.

A batch reads only its own run dates of the starting summary and the ledger.

Progress lives in the query's checkpoint folder; a restart resumes from the
last committed batch and replays at most the batch in flight.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadaudit.operators import joblog as L
from loadaudit.sources.storage import table_exists, write_partitioned

LEDGER_COLUMNS = [
    "seq", "program_id", "run_start", "area", "subject", "load_type", "schema_name",
    "table_name", "base_date", "round", "step_name", "step_no", "step_no_num", "step_start",
    "step_end", "run_elapsed", "step_elapsed", "rows", "result_code", "error_no", "error_msg",
    "raw_error_msg", *L.COUNT_COLUMNS,
]


@dataclass(frozen=True)
class StreamTables:
    """Folders of one streaming log pipeline."""

    root: str

    @property
    def summary(self) -> str:
        return f"{self.root}/run_summary"

    @property
    def ledger(self) -> str:
        return f"{self.root}/call_ledger"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejected_calls"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


class LogStreamMerger:
    """The ``foreachBatch`` function of the streaming log pipeline."""

    def __init__(self, spark: SparkSession, start: DataFrame, tables: StreamTables):
        self.spark = spark
        self.tables = tables
        self.start = start.select(*L.SUMMARY_COLUMNS)

    def _ledger(self, dates: list) -> DataFrame:
        """The stored calls of runs that started on these dates; other partitions aren't read."""
        return self.spark.read.parquet(self.tables.ledger).filter(F.col("run_date").isin(dates))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        rejects = L.rejected_calls(batch).withColumn("batch_id", F.lit(batch_id))
        rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id"
        ).parquet(self.tables.rejects)

        enriched = L.enriched_calls(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dates = [r[0] for r in enriched.select(F.to_date("run_start")).distinct().collect()]
            start = self.start.filter(F.col("run_date").isin(dates))
            calls = L.unapplied_calls(enriched, start).select(*LEDGER_COLUMNS, F.to_date("run_start").alias("run_date"))
            if table_exists(spark, self.tables.ledger):
                before = self._ledger(dates).filter(F.col("batch_id") < batch_id)
                calls = calls.join(before.select("seq"), "seq", "left_anti")
            # Sorted by date, so that each task writes few files.
            calls.withColumn("batch_id", F.lit(batch_id)).repartitionByRange("run_date", "seq").write.mode(
                "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date", "batch_id").parquet(
                self.tables.ledger)
        finally:
            enriched.unpersist()
        if not table_exists(spark, self.tables.ledger):
            return
        ledger = self._ledger(dates).filter(F.col("batch_id") <= batch_id)
        changed = [r.run_date for r in ledger.filter(F.col("batch_id") == batch_id).select("run_date").distinct().collect()]
        if changed:
            on_changed = F.col("run_date").isin(changed)
            # The ledger holds only calls that the starting summary hasn't applied.
            fresh = ledger.filter(on_changed).drop("batch_id", "run_date").withColumn(
                "stored_last_seq", F.lit(None).cast("bigint"))
            write_partitioned(L.merge_unapplied(start.filter(on_changed), fresh), self.tables.summary, "run_date",
                              ("program_id", "run_start"), dynamic=True)


def start_log_stream(
    spark: SparkSession,
    source: DataFrame,
    start: DataFrame,
    tables: StreamTables,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the streaming log pipeline; returns the ``StreamingQuery``.

    ``source`` is a streaming DataFrame of logging calls; ``start`` the stored
    summary the stream begins from, written as the summary table on the first
    run only.
    """
    if not table_exists(spark, tables.summary):
        write_partitioned(start.select(*L.SUMMARY_COLUMNS), tables.summary, "run_date",
                          ("program_id", "run_start"))
    writer = source.writeStream.foreachBatch(LogStreamMerger(spark, start, tables)).option(
        "checkpointLocation", tables.checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_summary(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The streamed run summary."""
    return spark.read.parquet(tables.summary).select(*L.SUMMARY_COLUMNS)


def read_detail(spark: SparkSession, tables: StreamTables, start: DataFrame) -> DataFrame:
    """Step detail of every applied call, one row per seq.

    A run not in the starting summary stores its run elapsed time on its
    lowest applied seq; every other call stores its step elapsed time.
    """
    ledger = spark.read.parquet(tables.ledger).drop("batch_id", "run_date")
    new_runs = ledger.join(start.select(*L.RUN_KEY), L.RUN_KEY, "left_anti")
    firsts = L.first_seq_per_run(new_runs)
    return L.detail_rows(ledger, firsts)
