from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from loadaudit.operators.ranking import group_row_number


def test_matches_window_row_number_with_a_hot_group(spark):
    # One group holds most rows; ties and NULL groups included.
    rows = [("hot", i % 37, i) for i in range(3000)] + [("cold", 1, 1), ("cold", 1, 1), (None, 2, 5)]
    df = spark.createDataFrame(rows, "g string, a int, b int")
    order = [F.col("a").asc(), F.col("b").asc()]
    got = group_row_number(df, ["g"], order, "n", partitions=16)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert Counter(map(tuple, got.select("g", "a", "b", "n").collect())) == Counter(
        map(tuple, want.select("g", "a", "b", "n").collect()))


def test_running_sum_matches_window(spark):
    # One busy group, one quiet group and a NULL group; order keys are unique.
    rows = [("busy", i, i % 2, 1 if i % 5 else -1) for i in range(2000)] + [("quiet", 1, 0, 4), (None, 2, 1, 7)]
    df = spark.createDataFrame(rows, "g string, t int, k int, v int")
    from loadaudit.operators.ranking import group_running_sum
    order = [F.col("t").asc(), F.col("k").asc()]
    got = group_running_sum(df, ["g"], order, F.col("v"), "run", partitions=16)
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(w))
    assert Counter(map(tuple, got.select("g", "t", "k", "run").collect())) == Counter(
        map(tuple, want.select("g", "t", "k", "run").collect()))
