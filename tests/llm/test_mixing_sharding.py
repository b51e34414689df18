"""Mixture targets and copies; even and stable shards."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loadaudit.llm.mixing import document_rates, mix_sources, source_targets
from loadaudit.llm.sharding import SLOTS, assign_shards, lookup_table


def shared_out(sizes):
    """Targets by sharing again and again what is above the limits."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    fixed, rest = {}, set(names)
    while True:
        left, total = sum(sizes.values()) - sum(fixed.values()), sum(weight[s] for s in rest)
        over = {s for s in rest if left * weight[s] / total > 3 * sizes[s] + 1e-9}
        if not over:
            return fixed | {s: left * weight[s] / total for s in rest}
        fixed |= {s: 3 * sizes[s] for s in over}
        rest -= over


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(k, s, int(z)) for s, n in [("b", 900), ("a", 40), ("ä", 30), (None, 200), ("c", 1500), ("d", 10), ("e", 3)]
            for k, z in enumerate(rng.lognormal(5, 1, n))] + [(1, "b", None), (2, "zero", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("x"))
    got = mix_sources(df.repartition(6)).collect()
    sizes = Counter()
    for _, s, z in rows:
        sizes[s] += z or 0
    want, taken = shared_out(sizes), Counter()
    for r in got:
        assert 0 <= r.copies <= 3 and r.source_size == sizes[r.source]
        assert abs(r.target - want[r.source]) < 1e-6 * (1 + want[r.source])
        taken[r.source] += r.copies * r.size
    assert len(got) == len(rows)
    for s in sizes:
        assert abs(taken[s] - want[s]) <= (0.02 * want[s] if sizes[s] > 20_000 else 0.1 * want[s] + 1), s
    again = mix_sources(df.repartition(2)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_rates_solve_the_dual(spark):
    df = spark.createDataFrame([(s, z) for s in "pqr" for z in range(1, 60)] + [("t", 5)] * 900, "source string, size long")
    targets = source_targets(df)
    rates = {(r.source, r["size"]): r.rate for r in document_rates(df, targets).collect()}
    for t in targets.collect():
        total = sum(rates[s, z] * z for s, z in df.collect() if s == t.source)
        assert abs(total - t.target) < 1e-4 * t.target


def test_rates_tilt_by_size(spark):
    """The longer a document, the further its rate is from 1, towards what its source needs."""
    rng = np.random.default_rng(6)
    rows = [(s, int(z)) for s, n in (("few", 900), ("most", 300), ("more", 500)) for z in rng.lognormal(5, 1.5, n)]
    df = spark.createDataFrame(rows, "source string, size long")
    targets = {t.source: t for t in source_targets(df).collect()}
    rates = document_rates(df, source_targets(df)).collect()
    for s, t in targets.items():
        mine = sorted((r["size"], r.rate) for r in rates if r.source == s)
        tilt = [np.log(2 * r / (3 - r)) / z for z, r in mine if 1e-6 < r < 3 - 1e-6]
        assert np.ptp(tilt) < 1e-6 * abs(tilt[0]) and (tilt[0] > 0) == (t.target > t.source_size)
        found = dict(mine)
        assert abs(sum(found[z] * z for x, z in rows if x == s) - t.target) < 1e-6 * t.target


def test_empty_mix(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(11)]
    before, after = lookup_table(names), lookup_table(names[:-1])
    assert np.ptp(np.bincount(before)) <= 1 and np.ptp(np.bincount(after)) <= 1
    assert ((before != after) & (before != 10)).mean() < 0.15  # slots that moved without need
    df = spark.range(20_000).select(F.when(F.col("id") % 5 > 0, F.col("id")).alias("k"), F.lit(1).alias("shard"),
                                    F.lit("x").alias("odd.name"))
    got = assign_shards(df, F.col("k"), names)
    assert got.columns == ["k", "odd.name", "shard"] and got.count() == 20_000
    placed = got.filter("k is not null").groupBy("shard").count().collect()
    assert len(placed) == 11 and max(r["count"] for r in placed) < 1.2 * 16_000 / 11
    assert got.filter("k is null").select("shard").distinct().count() == 1
    assert assign_shards(df.limit(0), F.col("k"), names).count() == 0 and len(before) == SLOTS


def test_shards_equal_the_table_and_keep_other_columns(spark):
    shards = [f"s{i}" for i in range(5)]
    df = spark.range(500).selectExpr("id", "id * 2 AS slot", "'mine' AS owner", "'old' AS shard", "xxhash64(id) AS h")
    got, table = assign_shards(df, F.col("id"), shards).collect(), lookup_table(shards).tolist()
    assert len(got) == 500 and all((r.slot, r.owner, r.shard) == (2 * r.id, "mine", shards[table[r.h % len(table)]]) for r in got)
