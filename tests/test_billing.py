import datetime as dt

from conftest import bag, duck, duck_frames
from pyspark.sql import functions as F

from loadaudit.operators import billing as B
from loadaudit.plans import billing as plans

PLANS = __import__("pathlib").Path(plans.__file__).parent

LINES = ("bill_no bigint, product_code string, mgmt_no bigint, detail_code string, customer_no bigint, "
         "member_no bigint, installment_no bigint, months bigint, paid int, pay_date date, "
         "last_receipt_date date, hold_code string, deleted int")
S = dt.date(606, 6, 6)  # sentinel for "not yet received"


def d(m, day):
    return dt.date(2026, m, day)


def _inputs(spark, extra_credit=0):
    rows = [
        (1, "101", 1, "00", 7, 70, 0, 0, 1, d(1, 15), d(1, 15), "A", 0),
        (1, "201", 1, "00", 7, 70, 1, 2, 1, d(1, 15), d(1, 15), "B", 0),
        (1, "201", 1, "00", 7, 70, 2, 2, 1, d(2, 15), d(2, 15), "A", 0),
        (1, "701", 1, "00", 7, 70, 1, 1, 1, d(1, 15), d(1, 15), "B", 0),
        (1, "701", 1, "00", 7, 70, 2, 1, 0, d(3, 15), S, "A", 0),
        (1, "801", 1, "00", 7, 70, 1, 3, 0, d(3, 15), S, "A", 0),
        (1, "301", 1, "00", 7, 70, 1, 3, 0, d(3, 15), S, "A", 0),
    ]
    lines = spark.createDataFrame(rows, LINES)
    headers = spark.createDataFrame([(1, d(2, 28), d(2, 28))],
                                    "bill_no bigint, last_pay_date date, last_receipt_date date")
    keys = {(r[0], r[1], r[2], r[3]) for r in rows}
    credit_rows = [(*k, "00", 0) for k in sorted(keys)] + [(*sorted(keys)[0], "00", 0)] * extra_credit
    credit = spark.createDataFrame(credit_rows, "bill_no bigint, product_code string, mgmt_no bigint, "
                                   "detail_code string, bill_code string, deleted int")
    return lines, headers, credit


def test_hand_worked_groups(spark):
    out = {r.product_code: r for r in B.billing_status(*_inputs(spark)).collect()}
    assert {p: (r.last_installment, r.paid_off, r.hold_code) for p, r in out.items()} == {
        "101": (0, 1, "A"), "201": (2, 1, "A"), "701": (1, 1, "B"), "801": (0, 0, "Z"),
        "301": (1, 0, "Z"),
    }
    rules = {r.product_code: r.rule for r in B.paid_off_rules(*_inputs(spark)).collect()}
    assert rules == {"101": "a", "201": "b", "701": "c", "801": "none", "301": "none"}


def test_repeated_credit_rows_change_nothing(spark):
    assert bag(B.billing_status(*_inputs(spark)).collect()) == bag(
        B.billing_status(*_inputs(spark, extra_credit=3)).collect()
    )


def test_one_group_with_a_third_of_all_lines(spark, sf001):
    lines, headers, credit = plans._inputs(spark, sf001)
    key = lines.join(headers, "bill_no", "left_semi").filter("deleted = 0 AND detail_code = '00'").first()
    one = lines.filter((lines.bill_no == key.bill_no) & (lines.product_code == key.product_code)
                       & (lines.mgmt_no == key.mgmt_no) & (lines.detail_code == "00") & (lines.deleted == 0))
    many = one.crossJoin(spark.range(lines.count() // 2 // one.count() + 1).select()).select(lines.columns)
    tables = {"bill_lines": lines.unionByName(many), "bill_headers": headers, "credit_lines": credit}
    want = duck_frames(tables, (PLANS / "billing_status.sql").read_text())
    assert bag(B.billing_status(*tables.values()).collect()) == bag(want)


def test_matches_duckdb(spark, sf001):
    got = plans.billing_status(spark, sf001).collect()
    want = duck(sf001, (PLANS / "billing_status.sql").read_text())
    assert bag(got) == bag(want)


def test_orphans_and_eligible_partition_live_lines(spark, sf001):
    lines, headers, credit = plans._inputs(spark, sf001)
    orphan = B.orphan_lines(lines, headers, credit).agg({"lines": "sum"}).first()[0]
    eligible = B.installment_mix(lines, headers, credit).agg({"lines": "sum"}).first()[0]
    assert orphan + eligible == B.live_lines(lines).count()


def test_hold_aging(spark, sf001):
    got = {(r.hold_code, r.days_past): (r.groups, r.bills) for r in B.hold_aging(*_inputs(spark)).collect()}
    # Oldest due lines are of 15 January, the header's last payment date is 28 February.
    assert got == {("A", 44): (2, 1), ("B", 44): (1, 1)}
    per_code = {r.hold_code: r.groups for r in plans.billing_hold_report(spark, sf001).collect()}
    aged = plans.billing_hold_aging(spark, sf001).groupBy("hold_code").sum("groups").collect()
    assert {r[0]: r[1] for r in aged} == {c: n for c, n in per_code.items() if c not in ("Z", None)}


def test_reports_match_plain_sql(spark, sf001):
    eligible = """WITH e AS (SELECT l.* FROM bill_lines l WHERE deleted = 0 AND detail_code = '00'
        AND EXISTS (SELECT 1 FROM bill_headers h WHERE h.bill_no = l.bill_no)
        AND EXISTS (SELECT 1 FROM credit_lines c WHERE c.bill_no = l.bill_no AND c.product_code = l.product_code
          AND c.mgmt_no = l.mgmt_no AND c.detail_code = '00' AND c.deleted = 0 AND c.bill_code = '00')) """
    assert bag(plans.billing_installment_mix(spark, sf001).collect()) == bag(duck(sf001, eligible + """
        SELECT months, count(*), count(DISTINCT (bill_no, product_code, mgmt_no)), count(*) FILTER (paid = 1),
               count(*) FILTER (paid = 1) / count(*) FROM e GROUP BY months"""))
    assert bag(plans.billing_customer_topk(spark, sf001).collect()) == bag(duck(sf001, eligible + """
        SELECT row_number() OVER (ORDER BY n DESC, customer_no), * FROM (
          SELECT customer_no, count(*) AS n, count(DISTINCT bill_no) FROM e
          WHERE customer_no IS NOT NULL AND paid = 0 GROUP BY customer_no) ORDER BY n DESC, customer_no LIMIT 20"""))
    status = f"WITH s AS ({(PLANS / 'billing_status.sql').read_text()}) "
    assert bag(plans.billing_hold_report(spark, sf001).collect()) == bag(duck(sf001, status + """
        SELECT hold_code, count(*), count(DISTINCT bill_no), count(DISTINCT customer_no) FROM s GROUP BY hold_code"""))
    assert bag(plans.billing_product_summary(spark, sf001).collect()) == bag(duck(sf001, status + """
        SELECT product_code, count(*), count(DISTINCT bill_no), count(*) FILTER (paid_off = 1),
               count(*) FILTER (hold_code <> 'Z'), count(*) FILTER (last_installment = 0), avg(last_installment)
        FROM s GROUP BY product_code"""))


def test_refresh_equals_a_full_rollup(spark, sf001, scratch):
    lines, headers, credit = plans._inputs(spark, sf001)
    new = lines.filter("pay_date >= '2026-03-01'")
    before = B.billing_status(lines.filter("pay_date < '2026-03-01' OR pay_date IS NULL"), headers, credit)
    changes = plans.refresh_status(spark, before, new, lines, headers, credit, f"{scratch}/refreshed").collect()
    want, old = B.billing_status(lines, headers, credit).collect(), {tuple(r)[:3]: tuple(r) for r in before.collect()}
    assert bag(spark.read.parquet(f"{scratch}/refreshed").collect()) == bag(want)
    moved = {tuple(r)[:3]: tuple(r) for r in want if old.get(tuple(r)[:3]) != tuple(r)}
    assert {tuple(r)[:3]: (*tuple(r)[:3], *tuple(r)[4:9]) for r in changes} == moved and len(changes) == len(moved)
    assert all((r.change == "new") == (tuple(r)[:3] not in old) for r in changes)
    assert all(tuple(r)[9:] == old[tuple(r)[:3]][5:] for r in changes if r.change == "changed")
    none = plans.refresh_status(spark, before, new.limit(0), lines, headers, credit, f"{scratch}/same")
    assert none.isEmpty() and bag(spark.read.parquet(f"{scratch}/same").collect()) == bag(before.collect())


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _small_files(spark, folder):
    """The inputs read from files that are small enough to be sent whole to every task."""
    for name, df in zip("lhc", _inputs(spark)):
        df.write.parquet(f"{folder}/{name}")
    return [spark.read.parquet(f"{folder}/{name}") for name in "lhc"]


def test_comparing_systems_keeps_tables_out_of_the_driver(spark, scratch, capsys):
    lines, headers, credit = _small_files(spark, scratch)
    new = lines.filter("product_code <> '301'").withColumn("hold_code", F.when(F.col("product_code") != "801", F.col("hold_code")))
    compared = B.compare_status(*(B.billing_status(x, headers, credit) for x in (lines, new.filter("installment_no < 2"))))
    plan = _plan(compared, capsys)
    assert "Broadcast" not in plan and plan.count("FullOuter") == 1 and "LeftOuter" not in plan
    got = {r.product_code: tuple(r)[3:] for r in compared.collect()}
    assert got == {"201": ("changed", ["hold_code", "last_installment"], 2, 1, 1, 1, "A", "B"),
                   "301": ("old_only", [], 1, None, 0, None, "Z", None)}


def test_refreshing_keeps_tables_out_of_the_driver(spark, scratch, capsys):
    lines, headers, credit = _small_files(spark, scratch)
    before = B.billing_status(lines.filter("pay_date < '2026-03-01'"), headers, credit)
    refreshed = B.refreshed_groups(lines.filter("pay_date >= '2026-03-01'"), lines, headers, credit)
    assert "Broadcast" not in _plan(B.status_changes(before, refreshed), capsys)


def test_rollup_deals_out_each_table_once(spark, capsys):
    plan = _plan(B.billing_status(*_inputs(spark)), capsys)
    # Lines and headers by bill, then their groups and the credit keys by group.
    assert plan.count("Exchange hashpartitioning") == 4 and "Generate" not in plan


def test_product_summary_deals_out_groups_not_lines(spark, scratch, capsys):
    plan = _plan(B.product_summary(B.billing_status(*_small_files(spark, scratch))), capsys)
    assert "Broadcast" not in plan and "LeftSemi" not in plan and "Generate" not in plan


def test_lines_are_not_sorted_to_find_their_headers(spark, scratch, capsys):
    plan = _plan(B.product_summary(B.billing_status(*_small_files(spark, scratch))), capsys).splitlines()
    assert sum("ShuffledHashJoin [bill_no" in line for line in plan) == 1
    # The one sort of lines is for their grouping; groups and credit keys are sorted to meet.
    assert sum("- Sort [" in line for line in plan) == 3
