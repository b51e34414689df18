"""The SQL width functions against their column forms."""

from pyspark.sql import functions as F

from loadaudit.functions.sqltext import register_width_functions
from loadaudit.functions.textwidth import byte_slice, byte_width
from loadaudit.operators.textwidth import cut_to_widths


def test_sql_functions_equal_column_functions(spark):
    register_width_functions(spark)
    # Made-up texts: Hangul, an accent, an emoji, and NUL characters beside a wide one.
    texts = [None, "", "abc", "가나다", "a가b나c", "é😀z", "가\x00b\x00", "\x00가\x00\x00나", "line\n", "가\n"]
    cuts = [(p, n) for p in (None, -9, -3, -1, 0, 1, 2, 3, 5, 20) for n in (None, -1, 0, 1, 2, 3, 9)]
    df = spark.createDataFrame([(t, p, n) for t in texts for p, n in cuts], "t string, p int, n int")
    rows = df.select("*", F.expr("byte_length_euckr(t)").alias("w"), F.expr("substrb_euckr(t, p, n)").alias("s"),
                     byte_width(F.col("t")).alias("want_w"), byte_slice(F.col("t"), F.col("p"), F.col("n")).alias("want_s"))
    assert [r for r in rows.collect() if (r.w, r.s) != (r.want_w, r.want_s)] == []
    assert spark.sql("SELECT substrb_euckr('a가b', 2)").first()[0] == "가b"


def test_cut_to_widths(spark):
    # Made-up texts around a width of three bytes.
    df = spark.createDataFrame([("가나", "abcd", 1), ("", None, 2), ("가a", "    ", 3)], "b string, a string, n int")
    out = cut_to_widths(df, {"b": 3, "a": 3})
    assert [tuple(r) for r in out.orderBy("n").collect()] == [
        ("가", "abc", 1, ["a", "b"]), ("", None, 2, []), ("가a", "   ", 3, ["a"])]
    assert cut_to_widths(out.drop("cut_columns"), {"b": 3, "a": 3}).filter("size(cut_columns) > 0").isEmpty()
