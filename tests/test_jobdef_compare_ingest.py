from conftest import bag

from loadaudit.operators import compare as X
from loadaudit.operators import ingest as I
from loadaudit.operators import jobdef as J

ATTRS = "application string, job_group string, job_name string, attribute string, value string"


def _graph_rows(edges, jobs):
    rows = [("A", "G", j, "CMDLINE", f"ksh run.sh P{j} x") for j in jobs]
    rows += [("A", "G", a, " incond", f"{b}-OK ODAT AND") for a, b in edges]
    return rows


def test_levels_and_cycles(spark):
    # Made-up dependency graph: a chain, a 2-cycle, a self-loop and a job behind the cycle.
    jobs = ["a", "b", "c", "d", "e", "f", "g"]
    edges = [("b", "a"), ("c", "b"), ("c", "a"), ("d", "e"), ("e", "d"), ("f", "d"), ("g", "g")]
    attrs = spark.createDataFrame(_graph_rows(edges, jobs), ATTRS)
    js, es = J.dependency_edges(attrs)
    levels = {r.job_name: (r.predecessors, r.level) for r in J.dependency_levels(js, es).collect()}
    assert levels == {"a": (0, 0), "b": (1, 1), "c": (2, 2), "d": (1, None), "e": (1, None),
                      "f": (1, None), "g": (1, None)}
    cycles = {(r.job_name, r.cycle_id, r.size) for r in J.dependency_cycles(js, es).collect()}
    assert cycles == {("d", "d", 2), ("e", "d", 2), ("g", "g", 1)}


def test_pivot_and_anomalies(spark):
    rows = [("A", "G", "j1", "CMDLINE", "ksh a P1 x"), ("A", "G", "j1", "incond", "z-OK"),
            ("A", "G", "j1", "INCOND", "y-OK"), ("A", "G", "j1", "OUTCOND", "q"),
            ("A", "G", "j1", "CMDLINE", "ksh a P1 x"), ("A", "G", "j2", "OUTCOND", "q")]
    attrs = spark.createDataFrame(rows, ATTRS)
    wide = {r.job_name: r for r in J.pivot_definitions(attrs).collect()}
    assert wide["j1"].incond == "y-OK\nz-OK" and wide["j1"].cmdline == "ksh a P1 x"
    assert wide["j2"].cmdline is None
    an = {r.job_name: r for r in J.attribute_anomalies(attrs).collect()}
    assert an["j1"].unknown == ["OUTCOND"] and an["j1"].irregular == ["incond"]
    assert an["j1"].duplicate_rows == 1 and "DAYSCAL" in an["j1"].missing


def test_table_lineage(spark):
    # Made-up jobs: r1 waits for one of the two other writers of S, r2 writes its own source.
    rows = [("A", "G", j, "CMDLINE", f"ksh run.sh P{j}  d {t}") for j, t in
            [("w1", "S"), ("w2", "S"), ("r1", "T"), ("r1", "U"), ("r2", "S")]]
    rows += [("A", "G", "r1", "description", "load [ S ] from [X]"), ("A", "G", "r2", "DESCRIPTION", "[S]"),
             ("A", "G", "w1", "DESCRIPTION", "[]"), ("A", "G", "w2", "DESCRIPTION", "none"),
             ("A", "G", "r1", "INCOND", "w1-OK ODAT AND"), ("A", "G", "r2", "INCOND", "r2-OK ODAT AND")]
    got = J.table_lineage(spark.createDataFrame(rows * 2, ATTRS)).collect()
    assert bag(got) == bag([("S", "T", "r1", 3, 1), ("S", "U", "r1", 3, 1), ("S", "S", "r2", 2, 0)])


def test_batch_forecast(spark):
    # Made-up jobs: c waits for a and b, which end at the same time; d is released later; e and f form a cycle.
    edges = [("c", "b"), ("c", "a"), ("d", "c"), ("e", "f"), ("f", "e"), ("g", "e")]
    rows = _graph_rows(edges, "abcdefg") + [("A", "G", "a", "TIMEFROM", t) for t in ("0100", " 0200", "2460", "3", None)]
    rows += [("A", "G", "b", "timefrom", "0200"), ("A", "G", "d", "TIMEFROM", "2359")]
    attrs = spark.createDataFrame(rows, ATTRS)
    runs = [("Pa", "2026-01-01 00:00:00", "2026-01-01 00:00:10", "Y"), ("Pa", "2026-01-02 00:00:00", "2026-01-02 00:00:11", "Y"),
            ("Pa", "2026-01-03 00:00:00", "2026-01-03 09:00:00", "N"), ("Pb", "2026-01-01 00:00:00", "2026-01-01 00:00:10", "Y"),
            ("Pb", "2026-01-02 00:00:00", "2026-01-01 00:00:00", "Y"), ("Pc", "2026-01-01 23:59:00", "2026-01-02 00:00:00", "Y")]
    summary = spark.createDataFrame(runs, "program_id string, s string, e string, finished string").selectExpr(
        "program_id", "cast(s AS timestamp_ntz) run_start", "cast(e AS timestamp_ntz) run_end", "finished")
    out = J.batch_forecast(*J.dependency_edges(attrs), J.release_seconds(attrs),
                           J.usual_run_seconds(J.program_links(attrs), summary))
    assert {r.job_name: tuple(r)[1:] for r in out.collect()} == {
        "a": (10, 7200, 7210, None), "b": (10, 7200, 7210, None), "c": (60, 7210, 7270, "a"),
        "d": (0, 86340, 86340, None), **{j: (0, None, None, None) for j in "efg"}}


def test_reconcile_partitions(spark):
    schema = "day string, a bigint, b bigint"
    old = spark.createDataFrame([("x", 1, 1), ("x", 2, None), (None, None, 5), ("gone", 1, 1)], schema)
    new = spark.createDataFrame([("x", 2, 1), ("x", 1, 2), (None, None, 5)], schema)
    got = X.reconcile_partitions(old, new, "day", ["a"], ["b"]).collect()
    assert bag(got) == bag([("x", 2, 3, 1, 2, 3, 2, ["distinct_b"]), (None, 1, None, 1, 1, None, 1, []),
                            ("gone", 1, 1, 1, 0, None, 0, ["distinct_b", "rows", "sum_a"])])
    assert {len(r.differences) for r in X.reconcile_partitions(old, old, "day", ["a"], ["b"]).collect()} == {0}


def test_compare_laws(spark, sf001):
    from loadaudit.sources.tables import read_table
    h = read_table(spark, sf001, "bill_headers")
    assert X.multiset_diff(h, h).count() == 0
    assert X.keyed_diff(h, h, ["bill_no"]).count() == 0
    right = h.limit(5).unionByName(h.limit(1))
    diff = {(r.side, r.copies) for r in X.multiset_diff(h.limit(5), right).collect()}
    assert diff == {("right_only", 1)}


def test_bound_query_binds_values(spark, sf001):
    from loadaudit.sources.tables import read_table
    read_table(spark, sf001, "step_events").createOrReplaceTempView("step_events")
    # A made-up hostile parameter: it must match nothing and run nothing.
    hostile = I.bound_query(spark, I.CALLS_PER_PROGRAM_SQL,
                            {"tbl": "step_events", "base_dt": "x' OR '1'='1"})
    assert hostile.count() == 0
    good = I.bound_query(spark, I.CALLS_PER_PROGRAM_SQL, {"tbl": "step_events", "base_dt": "20260131"})
    total = spark.table("step_events").filter("base_date = '20260131'").count()
    assert sum(r.calls for r in good.collect()) == total
