from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadaudit.functions.textwidth import byte_slice, byte_width
from loadaudit.operators import calendar as C

WORD = "ABC가나다"


def _width(s):
    return None if not s else sum(1 if ord(ch) < 128 else 2 for ch in s)


def _slice(s, pos, ln):
    """Brute-force byte slice, character by character."""
    if s is None or pos is None:
        return None
    w = _width(s) or 0
    start = 1 if pos == 0 else (max(w + pos + 1, 1) if pos < 0 else pos)
    end = w if ln is None else start + ln - 1
    if (ln is not None and ln <= 0) or start > w:
        return ""
    out, b = [], 1
    for ch in s:
        cw = 1 if ord(ch) < 128 else 2
        if b >= start and b + cw - 1 <= end:
            out.append(ch)
        b += cw
    return "".join(out)


def test_width_goldens(spark):
    df = spark.createDataFrame([(WORD,), ("",), (None,), ("é😀",)], "s string")
    assert [r[0] for r in df.select(byte_width(F.col("s"))).collect()] == [9, None, None, 4]


def test_slice_goldens(spark):
    cases = [(1, 3, "ABC"), (4, 2, "가"), (4, 4, "가나"), (-4, 4, "나다"), (5, 3, "나"), (4, 1, ""),
             (0, 2, "AB"), (-20, 2, "AB"), (6, None, "나다"), (1, 0, ""), (10, 1, ""), (None, 1, None)]
    df = spark.createDataFrame([(WORD,)], "s string")
    got = df.select(*[byte_slice(F.col("s"), F.lit(p).cast("int"), ln).alias(f"c{i}")
                      for i, (p, ln, _) in enumerate(cases)]).first()
    assert list(got) == [want for _, _, want in cases]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ab가é😀 ", max_size=12),
                          st.integers(-15, 15), st.one_of(st.none(), st.integers(-2, 12))),
                min_size=1, max_size=8))
def test_slice_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "s string, p int, n int")
    got = df.select(byte_slice(F.col("s"), F.col("p"), F.col("n"))).collect()
    for (s, p, n), (r,) in zip(rows, got):
        assert r == _slice(s, p, n)
        if n is not None and r:
            assert _width(r) <= n


def test_calendar_goldens(spark):
    df = spark.createDataFrame([("202402",), ("20240331",)], "base_date string")
    b = {r.base_date: r for r in C.month_bounds(df).collect()}
    assert (b["202402"].work_date, b["202402"].month_end) == ("20240201", "20240229")
    o = C.offsets(spark.createDataFrame([("20240331",)], "base_date string")).first()
    assert (o.prev_day, o.next_month, o.months_back[0], o.back_24, o.prev_month_start,
            o.prev_month_end, o.prev2_month_end) == (
        "20240330", "202404", "202402", "202203", "20240201", "20240229", "20240131")
    assert len(o.months_back) == 14
