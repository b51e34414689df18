"""When a program's usual run time changed for good.

A cut splits a program's runs, in order of their start, into those before and
those after it.  Its strength is the number of pairs across the cut in which the
later run is slower, less those in which it is faster, without the sign.  The
strongest cut is a change if chance would rarely make one as strong, and then
both sides are examined in the same way.

All pairs are never listed.  A run's balance is how many runs of its stretch are
slower than it less how many are faster, which the sorted run times tell.  Pairs
on one side of a cut cancel out in the sum of the balances before it, which is
therefore the cut's strength.  Both steps are running sums over range-partitioned
rows, so no task holds all runs of a program.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadaudit.operators.ranking import group_running_sum
from loadaudit.operators.skew import join_dimension
from loadaudit.sources.storage import checkpointed

# A cut counts if chance would make one as strong with at most this probability.
CHANCE = 0.001

_STRETCH = ["program_id", "since"]


def _strongest_cuts(runs: DataFrame) -> DataFrame:
    """The first of the strongest cuts of each stretch: ``cut`` is the start of the first run after it."""
    totals = runs.groupBy(*_STRETCH).agg(F.count(F.lit(1)).alias("n"))
    values = runs.groupBy(*_STRETCH, "seconds").agg(F.count(F.lit(1)).alias("equal"))
    upto = group_running_sum(values, _STRETCH, [F.col("seconds").asc()], F.col("equal"), "upto")
    balance = join_dimension(upto, totals, _STRETCH).select(
        *_STRETCH, "seconds", "n", (F.col("n") - 2 * F.col("upto") + F.col("equal")).alias("balance"))
    summed = group_running_sum(join_dimension(runs, balance, [*_STRETCH, "seconds"]), _STRETCH,
                               [F.col("run_start").asc()], F.col("balance"), "sum")
    before = F.abs(F.col("sum") - F.col("balance"))
    best = F.min(F.struct((-before).alias("minus_strength"), F.col("run_start").alias("cut")))
    return summed.groupBy(*_STRETCH).agg(F.max("n").alias("n"), best.alias("best")).select(
        *_STRETCH, "n", (-F.col("best.minus_strength")).alias("strength"), "best.cut")


def runtime_changes(runs: DataFrame, chance: float = CHANCE) -> DataFrame:
    """One row per change of a program's run time.

    ``runs`` has ``program_id``, ``run_start`` (different in each run of a
    program) and ``seconds``.  Returns ``program_id``, ``changed_at`` (the start
    of the first run after the change) and the number and median seconds of the
    runs since the previous change and up to the next one.
    """
    runs = checkpointed(runs.select("program_id", "run_start", F.col("seconds").cast("bigint").alias("seconds")))
    open_runs, cuts = runs.withColumn("since", F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")), []
    while True:
        k, n = F.col("strength").cast("double"), F.col("n").cast("double")
        rare = 2 * F.exp(-6 * k * k / (n * n * n + n * n)) < chance
        found = checkpointed(_strongest_cuts(open_runs).filter((F.col("strength") > 0) & rare).select(*_STRETCH, "cut"))
        cuts.append(found.select("program_id", "cut"))
        if found.isEmpty():
            break
        open_runs = checkpointed(join_dimension(open_runs, found, _STRETCH).select(
            "program_id", "run_start", "seconds",
            F.when(F.col("run_start") >= F.col("cut"), F.col("cut")).otherwise(F.col("since")).alias("since")))
    changes = cuts[0]
    for more in cuts[1:]:
        changes = changes.unionByName(more)
    # A program has few changes, as each needs many runs.
    changes = changes.groupBy("program_id").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    stretch = F.size(F.filter("cuts", lambda c: c <= F.col("run_start")))
    parts = join_dimension(runs, changes, ["program_id"]).groupBy("program_id", "cuts", stretch.alias("part")).agg(
        F.count(F.lit(1)).alias("runs"), F.percentile("seconds", F.lit(0.5)).alias("median"))
    before = parts.select("program_id", (F.col("part") + 1).alias("part"), F.col("runs").alias("runs_before"),
                          F.col("median").alias("median_before"))
    return parts.join(before, ["program_id", "part"]).select(
        "program_id", F.get("cuts", F.col("part") - 1).alias("changed_at"), "runs_before",
        F.col("runs").alias("runs_after"), "median_before", F.col("median").alias("median_after"))
