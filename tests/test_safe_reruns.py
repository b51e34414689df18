"""Loads, snapshots and checks that stay right when they run again or meet odd values."""

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loadaudit.functions.timefmt import is_compact_time
from loadaudit.operators import jobdef
from loadaudit.operators.ingest import read_clean_csv
from loadaudit.sources import storage


def test_line_breaks_are_no_part_of_times(spark):
    df = spark.createDataFrame([("20260101000000",), ("20260101000000\n",)], "t string")
    assert [r[0] for r in df.select(is_compact_time(F.col("t"))).collect()] == [True, False]


def test_quoted_csv_values(spark, scratch):
    path = f"{scratch}/x.csv"
    with open(path, "w") as f:
        f.write('a,b\n"he said ""hi"", ok", 2 \n')
    assert [tuple(r) for r in read_clean_csv(spark, path).collect()] == [('he said "hi", ok', "2")]
    with open(path, "a") as f:
        f.write('"two\nlines",3\n')
    assert [r.a for r in read_clean_csv(spark, path, multi_line=True).collect()][1] == "two\nlines"


def test_only_a_missing_table_counts_as_missing(spark, scratch):
    assert not storage.table_exists(spark, f"{scratch}/none")
    with pytest.raises(Exception) as e:
        storage.table_exists(spark, "nosuchstore://x/y")
    assert not (isinstance(e.value, AnalysisException) and e.value.getCondition() == "PATH_NOT_FOUND")


def test_levels_of_a_chain_beside_a_cycle(spark, monkeypatch):
    monkeypatch.setattr(jobdef, "LEVELS_PER_CHECKPOINT", 2)
    edges = [(f"j{i + 1}", f"j{i}") for i in range(6)] + [("j6", "j2"), ("a", "b"), ("b", "a"), ("c", "a")]
    jobs = spark.createDataFrame([(n,) for n in sorted({x for e in edges for x in e})], "job_name string")
    got = jobdef.dependency_levels(jobs, spark.createDataFrame(edges, "job string, pred string")).collect()
    assert {r.job_name: r.level for r in got} == {f"j{i}": i for i in range(7)} | {"a": None, "b": None, "c": None}
