from conftest import bag

from loadaudit.operators import joblog as L
from loadaudit.plans import joblog as plans
from loadaudit.streaming import logstream as S


def test_stream_restart_and_replay_equal_batch(spark, sf001, scratch):
    ev = plans._events(spark, sf001)
    feed = f"{scratch}/feed"
    # Split the feed into several files, so micro-batches cut runs apart.
    ev.repartition(6, "seq").write.parquet(feed)
    start = plans._stored(spark, sf001)
    tables = S.StreamTables(f"{scratch}/pipe")

    def source():
        return spark.readStream.schema(ev.schema).option("maxFilesPerTrigger", 2).parquet(feed)

    q = S.start_log_stream(spark, source(), start, tables)
    q.awaitTermination(600)
    # A restart from the checkpoint must count nothing twice.
    q = S.start_log_stream(spark, source(), start, tables)
    q.awaitTermination(600)
    # Calls delivered again in a later micro-batch must change nothing either.
    merger = S.LogStreamMerger(spark, start, tables)
    merger(ev.limit(500), 10_000)
    want = bag(plans.current_summary(spark, sf001).collect())
    assert bag(S.read_summary(spark, tables).collect()) == want
    detail = S.read_detail(spark, tables, start)
    assert detail.count() == detail.select("seq").distinct().count()
    applied = L.applied_detail(start, ev)
    assert bag(detail.collect()) == bag(applied.collect())
