"""Row numbers within groups that stay balanced when one group is huge.

``Window.partitionBy(group).orderBy(...)`` sends a whole group to one task.
``group_row_number`` instead range-partitions rows on (group, order), so a
large group is spread over consecutive partitions, numbers rows within each
partition, and adds to each row the number of its group's rows in earlier
partitions.  That offset table has one row per (group, partition) touched,
at most groups + partitions rows.  The numbered rows are checkpointed to the
shared checkpoint folder first, so every read sees the same partitions.

Rows that tie on every order column get consecutive numbers in no fixed
order, as with ``row_number``; callers order by every column they output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadaudit.operators.skew import join_dimension
from loadaudit.sources.storage import checkpointed


def group_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``out`` = 1-based position of each row within its group."""
    group = list(group)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    # Both the offset table and the rows read this one materialised copy, so
    # they agree on partitions even if a stage is recomputed.
    tagged = checkpointed(ranged.withColumn("_pid", pid).withColumn("_idx", local))
    blocks = tagged.groupBy(*group, "_pid").agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    renamed = blocks.drop("_rows").select(
        *[F.col(g).alias(f"_b{i}") for i, g in enumerate(group)], "_pid", "_first", "_offset"
    ).withColumnRenamed("_pid", "_bpid")
    cond = [F.col(g).eqNullSafe(F.col(f"_b{i}")) for i, g in enumerate(group)]
    joined = tagged.join(renamed, [*cond, F.col("_pid") == F.col("_bpid")], "inner").drop(
        *[f"_b{i}" for i in range(len(group))], "_bpid"
    )
    return joined.withColumn(
        out, (F.col("_idx") - F.col("_first") + 1 + F.col("_offset")).cast("int")
    ).drop("_pid", "_idx", "_first", "_offset")


def group_running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    value: Column,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``out`` = running sum of ``value`` within its group, in order.

    Same scheme as ``group_row_number``: sums inside each range partition come
    from a window over (partition, group) pieces, which range partitioning
    keeps balanced, and each piece adds the totals of its group in earlier
    partitions.  Rows tying on every order column land in one partition.
    """
    group = list(group)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    tagged = checkpointed(
        df.repartitionByRange(n, *keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_v", value)
    )
    piece = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = tagged.withColumn("_local", F.sum("_v").over(piece))
    blocks = tagged.groupBy(*group, "_pid").agg(F.sum("_v").alias("_tot"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
    renamed = blocks.select(
        *[F.col(g).alias(f"_b{i}") for i, g in enumerate(group)],
        F.col("_pid").alias("_bpid"), "_offset",
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_b{i}")) for i, g in enumerate(group)]
    joined = local.join(renamed, [*cond, F.col("_pid") == F.col("_bpid")], "inner")
    return joined.withColumn(out, F.col("_local") + F.col("_offset")).drop(
        *[f"_b{i}" for i in range(len(group))], "_bpid", "_pid", "_v", "_local", "_offset"
    )


def group_median(counts: DataFrame, group: Sequence[str], value: str, weight: str, out: str) -> DataFrame:
    """The exact median of each group's ``value``, every row of which counts ``weight`` times.

    Positions come from a range-partitioned running sum, so no task holds a
    whole group's values.  NULL values don't count.
    """
    group = list(group)
    present = counts.filter(F.col(value).isNotNull())
    upto = group_running_sum(present, group, [F.col(value).asc()], F.col(weight), "_upto")
    total = present.groupBy(*group).agg(F.sum(weight).alias("_total"))

    def holds(position: Column) -> Column:
        return ((F.col("_upto") - F.col(weight) < position) & (position <= F.col("_upto"))).cast("int")

    # The two middle positions are the same one if the total is odd.
    middle = holds(F.expr("(_total + 1) div 2")) + holds(F.expr("(_total + 2) div 2"))
    return join_dimension(upto, total, group).withColumn("_middle", middle).filter("_middle > 0").groupBy(*group).agg(
        (F.sum(F.col(value) * F.col("_middle")) / 2).cast("double").alias(out))
