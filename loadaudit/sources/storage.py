"""Where jobs keep the tables they write, and how they write them.

Job output goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), or the SQL warehouse folder when no checkpoint
folder is configured and that one is shared too; on a cluster never a machine-local temporary folder.  Each job run
takes a fresh sub-folder, so reruns never collide and nothing is deleted.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        local = urlsplit(root).scheme in ("", "file")
        if local and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return root.rstrip("/")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a parquet table has been written at ``path``; storage errors rise."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/loadaudit/{job}/{uuid.uuid4().hex}"


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_cols: tuple[str, ...] = (),
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write ``df`` as parquet partitioned by ``partition_col``.

    Rows are range-partitioned on (partition column, ``sort_cols``) and sorted
    within each task, so every task writes one contiguous, sorted slice: few
    files per partition value, tight parquet min/max statistics for pruning,
    and a partition value holding a large share of the rows is split over
    several tasks instead of landing in one.  ``dynamic`` replaces only the
    partition values present in ``df`` and leaves the others untouched.
    """
    keys = (partition_col, *sort_cols)
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = out.write.mode(mode).partitionBy(partition_col)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def append(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Append ``df`` to the parquet table at ``path``."""
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def write_load(df: DataFrame, path: str, load_id: str) -> None:
    """Write one load's rows as its own partition, replacing those of an earlier try."""
    df.withColumn("load_id", F.lit(load_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/loadaudit/_checkpoints")
    return df.checkpoint(eager=True)
