"""Statistics kept per day and load kept per hour, against the rows they stand for."""

import math
from datetime import timedelta

from conftest import bag
from pyspark.sql import functions as F

from loadaudit.plans import joblog
from loadaudit.streaming import hourly as H


def test_hourly_load_of_stopped_and_repeated_batches(spark, data_dir, scratch):
    events = joblog._events(spark, f"{data_dir}/sf0.001")
    want = bag(H.hourly_load(H.calls_by_hour(events)).drop("day").collect())
    feed, tables = f"{scratch}/feed", H.HourlyTables(f"{scratch}/out")

    def run():
        source = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 2).parquet(feed)
        H.start_hourly_load(source, tables).awaitTermination()
    events.filter("seq % 2 = 0").repartition(3).write.parquet(feed)
    run()
    events.filter("seq % 2 = 1 OR seq % 10 = 0").repartition(3).write.mode("append").parquet(feed)
    run()
    H.HourlyLoad(tables)(events, 99)  # all calls once more
    assert bag(H.read_hourly_load(spark, tables).collect()) == want
    late = spark.read.parquet(tables.late)
    assert late.count() == late.select("seq").distinct().count() == sum(r[-1] * n for r, n in want.items()) > 0


def test_hours_of_made_up_calls(spark, data_dir):
    schema = joblog._events(spark, f"{data_dir}/sf0.001").schema
    call = dict.fromkeys(schema.names) | {"program_id": "MCSRK_001", "run_start": "20260110090000", "row_count": "7",
                                         "dml_kind": "I", "target": "DM.t"}
    rows = [  # received_at is UTC, nine hours behind
        {"seq": 1, "step_end": "20260110095959", "received_at": "2026-01-10 01:59:59"},                  # an hour later: in time
        {"seq": 2, "step_end": "20260110095959", "received_at": "2026-01-10 02:00:00"},                  # late
        {"seq": 3, "received_at": "2026-01-10 00:30:00"},                                                # no end: 09:30
        {"seq": 3, "received_at": "2026-01-10 00:30:00"},
        {"seq": 4, "step_end": "99990101000000", "received_at": "2026-01-10 00:30:00", "error_no": "5"},
        {"seq": 5, "step_end": "20261301000000", "received_at": "2026-01-10 00:30:00"},                  # no such month
    ]
    df = spark.createDataFrame([tuple((call | r)[c] for c in schema.names) for r in rows],
                               ", ".join(f"{f.name} {'string' if f.name == 'received_at' else f.dataType.simpleString()}" for f in schema))
    df = df.withColumn("received_at", F.col("received_at").cast("timestamp"))
    got = {str(r.hour_start): (r.calls, r.failed_calls, r.insert_count, r.late_calls) for r in H.hourly_load(H.calls_by_hour(df)).collect()}
    assert got == {"2026-01-10 09:00:00": (2, 0, 14, 1), "9999-01-01 00:00:00": (1, 1, 7, 0)}
