"""Scheduler-export jobs over ``job_attributes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadaudit.operators import jobdef as J
from loadaudit.plans.joblog import current_summary
from loadaudit.sources.storage import run_folder
from loadaudit.sources.tables import read_table


def _attrs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_attributes")


def jobdef_import(spark: SparkSession, folder: str) -> DataFrame:
    """The export pivoted to one definition row per job, stored as a table."""
    wide = J.pivot_definitions(_attrs(spark, folder))
    path = f"{run_folder(spark, 'job_definitions')}/job_definitions"
    wide.write.mode("overwrite").parquet(path)
    return spark.read.schema(wide.schema).parquet(path)


def jobdef_dependency_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduling depth of every job from its input conditions."""
    jobs, edges = J.dependency_edges(_attrs(spark, folder))
    return J.dependency_levels(jobs, edges)


def jobdef_dependency_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs whose input conditions form cycles."""
    jobs, edges = J.dependency_edges(_attrs(spark, folder))
    return J.dependency_cycles(jobs, edges)


def jobdef_redundant_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Input conditions that can be dropped, as the job waits through another one anyway."""
    jobs, edges = J.dependency_edges(_attrs(spark, folder))
    return J.redundant_waits(jobs, edges)


def jobdef_program_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each scheduled job's program and that program's latest run."""
    return J.program_status(J.program_links(_attrs(spark, folder)), current_summary(spark, folder))


def jobdef_table_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Which table feeds which through which job, and whether the job waits for the source's writers."""
    return J.table_lineage(_attrs(spark, folder))


def jobdef_batch_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """When each job can start and end, and the predecessor that delays it."""
    attrs = _attrs(spark, folder)
    jobs, edges = J.dependency_edges(attrs)
    run_seconds = J.usual_run_seconds(J.program_links(attrs), current_summary(spark, folder))
    return J.batch_forecast(jobs, edges, J.release_seconds(attrs), run_seconds)


def jobdef_rerun_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which jobs must run again after a failed batch, in which order, and the tables they write."""
    return J.rerun_plan(_attrs(spark, folder), jobdef_program_status(spark, folder))


def jobdef_attribute_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs with incomplete, unknown, irregular or duplicated definition rows."""
    return J.attribute_anomalies(_attrs(spark, folder))
