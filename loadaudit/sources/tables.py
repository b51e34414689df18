"""Reading the audited tables from a folder of parquet files.

Each table is one parquet dataset named ``<folder>/<name>.parquet``.  Reads
are lazy: callers select the columns they need, so the scan's ``ReadSchema``
and ``PushedFilters`` carry only what the job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables this library reads, by family.
LOG_TABLES = ("step_events", "run_log")
META_TABLES = ("check_findings", "check_exclusions", "check_history", "meta_columns")
BILLING_TABLES = ("bill_lines", "bill_headers", "credit_lines")
STATS_TABLES = ("stat_specs", "stat_history")
SCHEDULER_TABLES = ("job_attributes",)

# Tables that should have a statistics spec.
PROFILED_TABLES = (
    "bill_lines",
    "bill_headers",
    "credit_lines",
    "step_events",
    "run_log",
    "check_findings",
    "meta_columns",
    "job_attributes",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` under ``folder`` as a streaming source of its files.

    The path is a one-character glob (``name.parque[t]``), which matches the
    table whether it is stored as one file or as a folder of files; the file
    source needs a glob or a folder, not a bare file.  New files that land
    under a folder-form table arrive as new micro-batches.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
