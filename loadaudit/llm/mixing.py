"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix.
Among all rates between 0 and ``MAX_COPIES`` that give every source its target
number of words, entropy balancing takes those closest to 1 in relative entropy.
These are exponentials of the document's size times a coefficient, bent below
the limit: a source that needs more words repeats its longer documents most, and
one that needs fewer leaves those out first.  Each source's coefficient solves a
convex dual problem.  Newton's method, kept between bounds, solves it for all
sources at once, with gradients and second derivatives summed by Spark.  The
rates are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadaudit.llm.tables import stored
from loadaudit.operators.ranking import group_running_sum

MAX_COPIES = 3
_UNIT = 1 << 20     # rates are rounded to this fraction, so that sums are exact in any order
_OFFSETS = 16       # places at which rounding may start
_TOLERANCE = 1e-7


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` words from documents' ``source`` and ``size``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share all
    words by weight.  No target exceeds ``MAX_COPIES`` times its source's size;
    what is above goes to the others by weight.  There is one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last()))
    weighed = totals.withColumn("weight", (place - 1) % 3 + 1).withColumn("limit", MAX_COPIES * F.col("source_size"))
    # Below some level of words per weight all sources stay under their limits.
    full = F.col("limit") / F.col("weight")
    fuller = every.orderBy("full", F.col("source").asc_nulls_last())
    before = fuller.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(fuller.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    weighed = weighed.withColumn("full", full).withColumn("level", level)
    level = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(every)["level"]
    return weighed.withColumn("level", level).select(
        "source", "source_size", "documents",
        F.least(F.col("weight") * F.col("level"), F.col("limit").cast("double")).alias("target"))


def _rate(tilt):
    """exp(tilt), bent so that it is 1 at 0 and stays below MAX_COPIES."""
    return MAX_COPIES / (1 + (MAX_COPIES - 1) * F.exp(-tilt))


def document_rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``source``, ``size`` and ``rate`` for every size that a source's documents have."""
    mean = F.col("source_size") / F.col("documents")
    x = F.col("size") / F.col("mean")
    counts = stored(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mixing_sizes")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    dual = stored(targets.select("source", mean.alias("mean"), "documents", ratio.alias("ratio"), F.lit(0.0).alias("b"),
                                 F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")), "mixing_dual")
    same = F.col("c.source").eqNullSafe(F.col("d.source"))
    inner = (F.col("ratio") > 0) & (F.col("ratio") < MAX_COPIES * (1 - 1e-12))  # others have no freedom
    while True:
        rows = counts.alias("c").join(dual.filter(inner).alias("d"), same).select(
            "d.*", "n", x.alias("x"), _rate(F.col("b") * x).alias("r"))
        sums = stored(rows.groupBy("source").agg(
            F.sum(F.col("n") * F.col("x") * (F.col("r") - F.col("ratio"))).alias("g"),
            F.sum(F.col("n") * F.col("x") * F.col("x") * F.col("r") * (1 - F.col("r") / MAX_COPIES)).alias("h")), "mixing_sums")
        off = F.abs("g") / F.col("documents") / F.col("ratio")
        steps = dual.alias("d").join(sums.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")), "left")
        if not (steps.agg(F.max(off)).first()[0] or 0) > _TOLERANCE:
            break
        steps = steps.select("d.*", "g", "h", off.alias("off")).withColumns({
            "low": F.when(F.col("g") < 0, F.col("b")).otherwise(F.col("low")),
            "high": F.when(F.col("g") > 0, F.col("b")).otherwise(F.col("high"))})
        newton = F.col("b") - F.col("g") / F.greatest("h", F.lit(1e-300))
        # Only a step back from beyond the solution can leave the bounds, and then both are known.
        b = (F.when((newton > F.col("low")) & (newton < F.col("high")), newton)
             .otherwise((F.col("low") + F.col("high")) / 2))
        dual = stored(steps.withColumn("b", F.when(F.col("off") > _TOLERANCE, b).otherwise(F.col("b")))
                      .drop("g", "h", "off"), "mixing_dual")
    rate = F.when(inner, _rate(F.col("b") * x)).otherwise(F.col("ratio"))
    return counts.alias("c").join(dual.alias("d"), same).select("c.source", "size", rate.alias("rate"))


def mix_sources(sizes: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """How many copies of each document the mix takes.

    ``sizes`` has ``doc_id`` (long), ``source`` and ``size`` (words); other
    columns are ignored.  Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` and the columns ``carried`` along,
    such as a key where ids repeat, one row per row of ``sizes``.
    A null source is a source of its own and a null size counts as 0.

    Within a source, documents are rounded in order of size, each taking the
    whole copies that the running sum of the rates passes.  So errors cancel
    among documents of like size, and of ``_OFFSETS`` places to start at the one
    that comes closest to the target is taken.
    """
    sizes = stored(sizes.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                                F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"), *carried), "mixing_documents")
    targets = stored(source_targets(sizes), "mixing_targets")
    rates = stored(document_rates(sizes, targets), "mixing_rates")
    rated = sizes.alias("d").join(
        rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.size") == F.col("r.size"))
    ).select("d.*", F.round(F.col("rate") * _UNIT).cast("long").alias("units"))
    order = [F.col("size").desc(), F.col("doc_id").asc_nulls_last(), F.col("units"), *map(F.col, carried)]
    summed = group_running_sum(rated, ["source"], order, F.col("units"), "upto")

    def copies(offset):
        return (F.floor((F.col("upto") + offset) / F.lit(_UNIT).cast("double"))
                - F.floor((F.col("upto") - F.col("units") + offset) / F.lit(_UNIT).cast("double")))
    starts = [k * _UNIT // _OFFSETS for k in range(_OFFSETS)]
    tried = summed.groupBy("source").agg(*[F.sum(copies(F.lit(s)) * F.col("size")).alias(f"t{s}") for s in starts])
    best = tried.alias("t").join(targets.alias("g"), F.col("t.source").eqNullSafe(F.col("g.source"))).select(
        "g.*", F.array_min(F.array(*[F.struct(F.abs(F.col(f"t{s}") - F.col("target")), F.lit(s).alias("start"))
                                     for s in starts]))["start"].alias("start"))
    return summed.alias("s").join(best.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source"))).select(
        "doc_id", "s.source", "size", "source_size", "target", copies(F.col("start")).cast("int").alias("copies"),
        *carried)
