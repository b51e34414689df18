"""Final ranks of rows by a distributed least-significant-digit radix sort.

A composite key is a row of digits.  Each pass orders the rows by one digit, the
last digit first, and keeps the order of rows that share it, so after the pass
over the first digit the rows are in order of the whole key.  A pass is a
counting sort: rows lie in blocks of neighbouring positions, every block counts
its rows per digit, and the sums of these counts over smaller digits and earlier
blocks say where a block's rows with a digit begin.  A row's new position is
that offset plus its place among its block's rows with the digit.

No task holds more than one block's rows of one digit in order, and equal keys
spread over blocks like all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadaudit.llm.hashtables import buckets
from loadaudit.llm.tables import stored

DIGIT_BITS = 11
BLOCK_ROWS = 1 << 20


def _digit(key: str, shift: int):
    # With the sign bit turned over, the order of the bits is that of the signed values.
    bits = F.col(key).bitwiseXOR(F.lit(-(1 << 63)))
    return F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")


def radix_ranks(rows: DataFrame, row: str, keys: Sequence[str]) -> DataFrame:
    """``row`` and ``rank``: 1 for the row with the smallest keys, the first key counting most.

    ``row`` is a different long in every row; the keys are longs without nulls.
    Rows with equal keys are ranked in order of ``row``'s hash, the same on every run.
    """
    spark = rows.sparkSession
    digits = [(k, shift) for k in reversed(keys) for shift in range(0, 64, DIGIT_BITS)]
    spans = rows.agg(F.count(F.lit(1)).alias("rows"), *[
        f(_digit(k, s)).alias(f"{name}{i}") for i, (k, s) in enumerate(digits) for name, f in (("lo", F.min), ("hi", F.max))
    ]).first()
    size = max(1, -(-spans.rows // max(buckets(spark), -(-spans.rows // BLOCK_ROWS))))
    placed = rows.select(F.col(row).alias("row"), *keys, F.xxhash64(row).alias("position"))
    placed = placed.withColumn("block", F.pmod("position", F.lit(-(-spans.rows // size) or 1)))
    for i, (key, shift) in enumerate(digits):
        if spans[f"lo{i}"] == spans[f"hi{i}"] and i < len(digits) - 1:
            continue  # all rows share this digit; the last pass turns hashes into positions if no other did
        among = Window.partitionBy("block", "digit").orderBy("position")
        placed = stored(placed.withColumn("digit", _digit(key, shift)).withColumn("place", F.row_number().over(among)),
                        "radix_pass")
        counts = placed.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("rows"))
        # At most 2 ** DIGIT_BITS rows, whatever the input.
        smaller = counts.groupBy("digit").agg(F.sum("rows").alias("rows")).select(
            "digit", (F.sum("rows").over(Window.orderBy("digit")) - F.col("rows")).alias("smaller"))
        earlier = F.sum("rows").over(Window.partitionBy("digit").orderBy("block")) - F.col("rows")
        offsets = counts.withColumn("earlier", earlier).join(F.broadcast(smaller), "digit").select(
            "digit", "block", (F.col("smaller") + F.col("earlier")).alias("offset"))
        placed = placed.join(offsets, ["digit", "block"]).select(
            "row", *keys, (F.col("offset") + F.col("place") - 1).alias("position"))
        placed = placed.withColumn("block", F.floor(F.col("position") / size))
    return placed.select(F.col("row").alias(row), (F.col("position") + 1).alias("rank"))
