"""Reconciling two systems' extracts of the same table.

``multiset_diff`` compares whole rows as multisets: both sides are tagged +1
and -1, unioned and summed per distinct row, so the comparison is one
partially aggregated shuffle with no join.  ``keyed_diff`` matches rows on a
key and names the columns that differ, NULL equal to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadaudit.sources.storage import run_folder


def multiset_diff(left: DataFrame, right: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Rows whose multiplicity differs: ``side``, the row's columns, ``copies``."""
    cols = [c for c in left.columns if c not in set(exclude)]
    tagged = left.select(*cols, F.lit(1).alias("_w")).unionByName(
        right.select(*cols, F.lit(-1).alias("_w"))
    )
    net = tagged.groupBy(*cols).agg(F.sum("_w").alias("_net")).filter(F.col("_net") != 0)
    return net.select(
        F.when(F.col("_net") > 0, F.lit("left_only")).otherwise(F.lit("right_only")).alias("side"),
        *cols,
        F.abs(F.col("_net")).cast("bigint").alias("copies"),
    )


def keyed_diff(left: DataFrame, right: DataFrame, keys: Sequence[str],
               exclude: Sequence[str] = (), shown: Sequence[str] = ()) -> DataFrame:
    """Keys on one side only, and keys whose compared columns differ.

    ``changed_columns`` lists differing column names in code-point order and
    is empty for one-sided keys.  The values of the columns ``shown`` come along
    as ``left_<name>`` and ``right_<name>``, null where that side lacks the key.
    """
    keys = list(keys)
    compared = sorted(c for c in left.columns if c not in set(keys) | set(exclude))
    l, r = (df.select(*keys, *[F.col(c).alias(f"{side}_{c}") for c in compared], F.lit(True).alias(f"_{side}"),
                      *[F.col(c).alias(f"{name}_{c}") for c in shown])
            for df, side, name in ((left, "l", "left"), (right, "r", "right")))
    both = l.join(r, keys, "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("_r").isNull(), F.lit("left_only"))
        .when(F.col("_l").isNull(), F.lit("right_only"))
        .otherwise(F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    out = both.select(*keys, status.alias("status"),
                      F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), diffs)
                      .otherwise(empty).alias("changed_columns"),
                      *[f"{side}_{c}" for c in shown for side in ("left", "right")])
    return out.filter((F.col("status") != "changed") | (F.size("changed_columns") > 0))


def reconcile_partitions(old: DataFrame, new: DataFrame, partition: str, sums: Sequence[str],
                         distincts: Sequence[str]) -> DataFrame:
    """Rows, sums and distinct counts of both tables for every value of ``partition``.

    NULL is a partition of its own.  A side without rows has 0 rows, NULL sums
    and 0 distinct values.  ``differences`` names the figures that differ
    between the sides, sorted, NULL equal to NULL.
    """
    used = list(dict.fromkeys([*sums, *distincts]))
    sides = old.select(partition, *used, F.lit("old").alias("_side")).unionByName(
        new.select(partition, *used, F.lit("new").alias("_side")))
    figures = {"rows": F.count(F.lit(1)), **{f"sum_{c}": F.sum(c) for c in sums},
               **{f"distinct_{c}": F.count_distinct(c) for c in distincts}}
    per_side = sides.groupBy(partition, "_side").agg(*[f.alias(n) for n, f in figures.items()])

    def of(side: str, name: str) -> Column:
        # At most one row per partition and side, so the maximum is its value.
        value = F.max(F.when(F.col("_side") == side, F.col(name)))
        return value if name.startswith("sum_") else F.coalesce(value, F.lit(0).cast("bigint"))

    both = per_side.groupBy(partition).agg(*[of(s, n).alias(f"{s}_{n}") for s in ("old", "new") for n in figures])
    differs = [F.when(~F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}")), F.lit(n)) for n in sorted(figures)]
    return both.withColumn("differences", F.array_compact(F.array(*differs)))


def spot_check(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a fixed order, each with the table's row count."""
    total = df.count()
    return df.orderBy(*order_by).limit(n).withColumn("total_rows", F.lit(total).cast("bigint"))


def row_digests(df: DataFrame, key: str) -> DataFrame:
    """Each row's ``key`` and a ``digest`` of all its columns."""
    # Hashes skip nulls, so which columns are null is hashed too.
    columns = [F.col(f"`{c}`") for c in sorted(df.columns)]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return df.select(F.col(key).alias("key"), row.alias("digest"))


def range_digests(df: DataFrame, key: str, width: int) -> DataFrame:
    """One row per range of ``width`` keys: its first key, the number of rows and a digest of them.

    Each system can compute its own; equal rows give equal digests in any order.
    """
    return row_digests(df, key).groupBy((F.floor(F.col("key") / width) * width).alias("first_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("digest").cast("decimal(38,0)")).alias("digest"))


def changed_ranges(old: DataFrame, new: DataFrame, key: str, width: int) -> DataFrame:
    """Key ranges whose rows differ, with both sides' rows and the number of keys that differ.

    Only the rows of ranges with different digests are read again.  Returns
    ``first_key``, ``old_rows``, ``new_rows`` and ``changed_keys``.
    """
    a, b = (range_digests(df, key, width).withColumnsRenamed({"rows": f"{side}_rows", "digest": f"{side}_digest"})
            for df, side in ((old, "old"), (new, "new")))
    # Read back from files, Spark knows how few these are and takes them to the rows instead of dealing out the rows.
    path = run_folder(old.sparkSession, "changed_ranges")
    a.join(b, "first_key", "full_outer").filter(
        ~F.col("old_digest").eqNullSafe(F.col("new_digest")) | ~F.col("old_rows").eqNullSafe(F.col("new_rows"))).select(
        "first_key", *[F.coalesce(f"{side}_rows", F.lit(0)).alias(f"{side}_rows") for side in ("old", "new")]).write.parquet(path)
    differ = old.sparkSession.read.parquet(path)
    ranges = differ.select("first_key")
    # An inner join: Spark would move a semi join before the digests and deal out whole rows if there are many ranges.
    both = [row_digests(df, key).select(
        "key", (F.col("digest").cast("decimal(20,0)") * sign).alias("digest"), F.lit(sign).alias("rows"),
        (F.floor(F.col("key") / width) * width).alias("first_key")).join(ranges, "first_key")
        for df, sign in ((old, 1), (new, -1))]
    keys = both[0].unionByName(both[1]).groupBy("first_key", "key").agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest"))
    changed = keys.filter("rows <> 0 OR digest <> 0").groupBy("first_key").agg(F.count(F.lit(1)).alias("changed_keys"))
    return differ.join(changed, "first_key")
