"""Ingest jobs: headed CSV exports to JSON lines, bound queries, spot checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadaudit.operators import compare as X
from loadaudit.operators import ingest as I
from loadaudit.sources.tables import read_table

# Parameters of the stored query run by bound_query.
BOUND_PARAMS = {"tbl": "step_events", "base_dt": "20260131"}


def clean_csv_to_json(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Read and clean a CSV export, write it as JSON lines and read it back."""
    records = I.read_clean_csv(spark, src)
    I.write_json_lines(records, dst)
    return spark.read.schema(records.schema).json(dst).select(*records.columns)


def bound_query(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per program for one base date, with table and date bound as parameters."""
    read_table(spark, folder, BOUND_PARAMS["tbl"]).createOrReplaceTempView(BOUND_PARAMS["tbl"])
    return I.bound_query(spark, I.CALLS_PER_PROGRAM_SQL, BOUND_PARAMS)


def table_spot_check(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten bill headers by bill number, with the table's row count."""
    return X.spot_check(read_table(spark, folder, "bill_headers"), ["bill_no"], 10)
