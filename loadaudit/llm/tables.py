"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from loadaudit.sources.storage import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a new shared folder and read back.

    Later steps start from the files, so a lost executor costs one task and
    not the whole lineage, and Spark knows the table's size when it plans joins.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark remove the shuffle files of finished jobs now.

    Spark removes them once the driver's JVM has collected the objects that
    stand for them, which may be long after their last use.  A job that works
    through its input one part after another calls this after each part, so
    that the files of one part make room for those of the next.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
