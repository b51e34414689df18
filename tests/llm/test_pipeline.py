"""The corpus pipeline keeps clean documents and acts on every decision."""

import os
import random
from collections import Counter

import corpus_pipeline
from loadaudit.llm.mixing import source_targets


def test_stages_on_the_smallest_tables(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns + ["shard"] * (name == "sharding")
        out = spark.createDataFrame(out.toArrow())
        sizes.append(out.count())
        docs = out
    assert sizes[1] < sizes[0] and sizes[2] < sizes[1] and sizes[3] <= sizes[2] and sizes[5] == sizes[4] > 0
    assert docs.filter("shard is null").count() == 0


def made_up_text(rnd, n):
    return " ".join(f"w{rnd.randrange(10_000)}" for _ in range(n))


def test_null_and_repeated_ids(spark):
    """Decisions reach the row they are about and no other."""
    folder, rnd = f"{os.environ['TEST_DATA_DIR']}/sf0.001", random.Random(4)
    a, b, c, d = (made_up_text(rnd, 60) for _ in range(4))

    def left(stage, rows):
        docs = spark.createDataFrame([(i, "s", t) for i, t in rows], "doc_id long, source string, text string")
        return Counter((r.doc_id, r.text) for r in stage(spark, docs.repartition(3), folder).collect())
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text), key=len)
    assert left(corpus_pipeline.drop_contaminated, [(None, item), (None, a), (7, item), (7, b)]) == Counter([(None, a), (7, b)])
    rows = [(None, a), (3, a), (3, b), (1, f"{a} more"), (None, c), (None, c), (5, d), (5, d), (None, None), (None, None)]
    assert left(corpus_pipeline.drop_near_duplicates, rows) == Counter(
        [(3, b), (1, f"{a} more"), (None, c), (5, d), (None, None), (None, None)])


def test_mix_of_null_and_repeated_ids(spark):
    rnd = random.Random(5)
    rows = [([None, 1, i][i % 3], source, made_up_text(rnd, rnd.randrange(5, 60))) for source in "abc" for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = Counter()
    for r in corpus_pipeline.mix(spark, docs, "").collect():
        taken[r.source] += len(r.text.split())
    sizes = spark.createDataFrame([(s, len(t.split())) for _, s, t in rows], "source string, size long")
    for t in source_targets(sizes).collect():
        assert abs(taken[t.source] - t.target) < 0.02 * t.target
    shards = corpus_pipeline.shard(spark, docs.filter("doc_id is null"), "").select("shard").distinct().count()
    assert shards > 32


def test_mix_stores_no_second_copy_of_the_documents(spark, monkeypatch):
    rnd, kept = random.Random(7), []
    rows = [(i, "ab"[i % 2], made_up_text(rnd, 40)) for i in range(100)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")

    def stored(df, name, to=corpus_pipeline.stored):
        kept.append(df.schema.simpleString())
        return to(df, name)
    monkeypatch.setattr(corpus_pipeline, "stored", stored)
    taken = Counter(map(tuple, corpus_pipeline.mix(spark, docs, "").collect()))
    assert kept and not any("text" in columns for columns in kept)
    assert set(taken) <= set(rows) and max(taken.values()) <= 6
    assert abs(sum(taken.values()) - len(rows)) <= 2


def test_columns_of_any_name_pass_all_stages(spark):
    folder, rnd = f"{os.environ['TEST_DATA_DIR']}/sf0.001", random.Random(6)
    mine = ["row", "doc", "copies", "copy", "_words", "slot", "owner", "size", "component_id"]
    rows = [(i, "s", made_up_text(rnd, 40), *[f"{c}{i}" for c in mine]) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, " + ", ".join(f"{c} string" for c in mine))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns + ["shard"] * (name == "sharding")
        got = {tuple(r)[:len(rows[0])] for r in out.collect()}
        assert got and got <= set(rows), name
        assert stage(spark, docs.limit(0), folder).count() == 0
