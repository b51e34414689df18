"""Installment billing rollup.

Per bill, product and management number the rollup reports the customer and
member, the last installment billed, whether the plan is paid off, and the
hold code.  Only live, billable lines count: not deleted, detail code ``00``,
with a bill header and a live credit key (``bill_code`` ``00``, not deleted).

Definitions, per line with its header ``H``:

* ``received``: the line's last receipt date is not the sentinel 0606-06-06
  (the date the source system writes for "not yet received").
* ``due``: ``pay_date <= H.last_pay_date`` or ``received``.
* A NULL condition counts as false; aggregates ignore NULLs.

Plan: filter lines (pushed to the scan), join the narrow headers on bill number
so that a bill with very many lines can be split over tasks, roll up to billing
groups, and only then look up the credit keys: all live lines of a group share one.
Reports that need no header dates count lines per group before any join.

Headers, credit keys and groups grow with the lines.  Their joins shuffle both
sides at every size (``hint``): sent whole to every task, they would first have
to fit into the driver's memory, and files say little about the room that their
rows take there.  Most are merge joins.  Lines find their header by hash instead,
as sorting all lines for it would spill much of them to disk; a task then holds
the headers of its own lines in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadaudit.operators.compare import keyed_diff
from loadaudit.operators.skew import join_dimension

# Last-receipt date the source system stores for a line not yet received.
NOT_RECEIVED = "0606-06-06"

GROUP_KEYS = ("bill_no", "product_code", "mgmt_no")


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def live_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not deleted and billable (detail code ``00``)."""
    return lines.filter((F.col("deleted") == 0) & (F.col("detail_code") == "00"))


def live_credit_groups(credit: DataFrame) -> DataFrame:
    """Billing groups with a live credit row (``bill_code`` ``00``, not deleted) for billable lines, each once."""
    live = (F.col("deleted") == 0) & (F.col("bill_code") == "00") & (F.col("detail_code") == "00")
    return credit.filter(live).select(*GROUP_KEYS).distinct().hint("merge")


def lines_with_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Live lines with a header, plus ``h_last_pay_date``, ``h_last_receipt_date``, ``received`` and ``due``."""
    hdr = headers.select(
        "bill_no",
        F.col("last_pay_date").alias("h_last_pay_date"),
        F.col("last_receipt_date").alias("h_last_receipt_date"),
    ).hint("shuffle_hash")
    received = _true(F.col("last_receipt_date") != F.lit(NOT_RECEIVED).cast("date"))
    joined = join_dimension(live_lines(lines).withColumn("received", received), hdr, ["bill_no"])
    return joined.withColumn("due", _true(F.col("pay_date") <= F.col("h_last_pay_date")) | F.col("received"))


def eligible_counts(lines: DataFrame, headers: DataFrame, credit: DataFrame, by: str) -> DataFrame:
    """Eligible lines counted per billing group and ``by``: ``lines``, ``paid_lines``, ``unpaid_lines``.

    Repeated credit rows change nothing; repeated lines count each time.
    """
    counted = live_lines(lines).groupBy(*GROUP_KEYS, by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("paid") == 1).alias("paid_lines"),
        F.count_if(F.col("paid") == 0).alias("unpaid_lines"),
    )
    with_header = join_dimension(counted, headers.select("bill_no").hint("merge"), ["bill_no"], "left_semi")
    return with_header.join(live_credit_groups(credit), list(GROUP_KEYS))


def _rollup_columns() -> dict[str, Column]:
    product_due_rule = F.substring("product_code", 1, 1).isin("2", "7", "8")
    qualifies = F.when(product_due_rule, F.col("due")).otherwise(
        _true((F.col("paid") == 1) | (F.col("installment_no") != 0))
    )
    receipt_ok = _true(F.col("pay_date") <= F.col("h_last_receipt_date")) | F.col("received")
    return {
        "customer_no": F.max("customer_no"),
        "member_no": F.max("member_no"),
        "last_installment": F.max(
            F.when(qualifies, F.col("installment_no")).otherwise(F.lit(0).cast("bigint"))
        ),
        "_max_months": F.max("months"),
        "_cnt_months": F.count("months"),
        "_max_paid": F.max("paid"),
        "_sum_paid": F.sum("paid"),
        "_sum_paid_received": F.sum(F.when(receipt_ok, F.col("paid"))),
        "hold_code": F.min(F.when(F.col("due"), F.col("hold_code")).otherwise(F.lit("Z"))),
        "oldest_due": F.min(F.when(F.col("due"), F.col("pay_date"))),
        "last_pay_date": F.max("h_last_pay_date"),
    }


def _rule_columns() -> tuple[Column, Column]:
    rule_a = _true((F.col("_max_months") == 0) & (F.col("_cnt_months") == 1))
    rule_b = _true((F.col("_cnt_months") >= 1) & (F.col("_cnt_months") == F.col("_sum_paid")))
    rule_c = _true(F.col("_max_months") == F.col("_sum_paid_received"))
    rule = (
        F.when(rule_a, F.lit("a"))
        .when(rule_b, F.lit("b"))
        .when(rule_c, F.lit("c"))
        .otherwise(F.lit("none"))
    )
    paid_off = (
        F.when(rule_a | rule_b, F.col("_max_paid"))
        .when(rule_c, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )
    return rule, paid_off


def billing_rollup(lines: DataFrame, headers: DataFrame, credit: DataFrame) -> DataFrame:
    """One row per billing group with the rollup and the paid-off rule applied."""
    grouped = lines_with_header(lines, headers).groupBy(*GROUP_KEYS).agg(
        *[c.alias(n) for n, c in _rollup_columns().items()]
    )
    rule, paid_off = _rule_columns()
    # Spark may move a semi join before the grouping, where it would deal out all lines again.
    live = grouped.join(live_credit_groups(credit), list(GROUP_KEYS))
    return live.withColumn("rule", rule).withColumn("paid_off", paid_off)


def billing_status(lines: DataFrame, headers: DataFrame, credit: DataFrame) -> DataFrame:
    """Customer, member, last installment, paid-off flag and hold code per group."""
    return billing_rollup(lines, headers, credit).select(
        *GROUP_KEYS,
        "customer_no",
        "member_no",
        F.col("last_installment").cast("bigint").alias("last_installment"),
        "paid_off",
        "hold_code",
    )


def refreshed_groups(new_lines: DataFrame, lines: DataFrame, headers: DataFrame, credit: DataFrame) -> DataFrame:
    """``billing_status`` of the groups that ``new_lines`` belong to, from all their ``lines``."""
    touched = live_lines(new_lines).select(*GROUP_KEYS).distinct().hint("merge")
    return billing_status(join_dimension(lines, touched, list(GROUP_KEYS), "left_semi"), headers, credit)


def status_changes(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Refreshed groups that ``stored`` lacks (``new``) or holds with other values (``changed``)."""
    values = [c for c in refreshed.columns if c not in GROUP_KEYS]
    old = stored.select(*GROUP_KEYS, F.struct(*values).alias("old")).hint("merge")
    both = refreshed.withColumn("now", F.struct(*values)).join(old, list(GROUP_KEYS), "left")
    return both.filter(~F.col("now").eqNullSafe(F.col("old"))).select(
        *GROUP_KEYS, F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"), *values,
        *[F.col(f"old.{c}").alias(f"old_{c}") for c in ("last_installment", "paid_off", "hold_code")],
    )


def paid_off_rules(lines: DataFrame, headers: DataFrame, credit: DataFrame) -> DataFrame:
    """Which paid-off rule decided each group: ``a``, ``b``, ``c`` or ``none``."""
    return billing_rollup(lines, headers, credit).select(*GROUP_KEYS, "rule", "paid_off")


def hold_aging(lines: DataFrame, headers: DataFrame, credit: DataFrame) -> DataFrame:
    """Held groups and their bills per hold code and age of the oldest due line.

    The age, ``days_past``, runs from that line's pay date to the header's last
    payment date; it is NULL if no due line has a pay date.
    """
    held = billing_rollup(lines, headers, credit).filter("hold_code <> 'Z'")
    days = F.datediff("last_pay_date", "oldest_due").alias("days_past")
    return held.groupBy("hold_code", days).agg(
        F.count(F.lit(1)).alias("groups"), F.count_distinct("bill_no").alias("bills")
    )


def product_summary(status: DataFrame) -> DataFrame:
    """Groups, bills, paid-off, held and zero-installment groups per product."""
    return status.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_distinct("bill_no").alias("bills"),
        F.count_if(F.col("paid_off") == 1).alias("paid_off_groups"),
        F.count_if(F.col("hold_code").isNotNull() & (F.col("hold_code") != "Z")).alias(
            "held_groups"
        ),
        F.count_if(F.col("last_installment") == 0).alias("zero_installment_groups"),
        F.avg("last_installment").cast("double").alias("avg_last_installment"),
    )


def hold_report(status: DataFrame) -> DataFrame:
    """Groups, bills and customers per resulting hold code (NULL is its own group)."""
    return status.groupBy("hold_code").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_distinct("bill_no").alias("bills"),
        F.count_distinct("customer_no").alias("customers"),
    )


def orphan_lines(lines: DataFrame, headers: DataFrame, credit: DataFrame) -> DataFrame:
    """Live billable lines dropped for a missing header or live credit key."""
    # All live lines of a group share one header and one credit key.
    counted = live_lines(lines).groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("lines"))
    has_header = headers.select("bill_no").distinct().withColumn("_h", F.lit(True)).hint("merge")
    has_credit = live_credit_groups(credit).withColumn("_c", F.lit(True)).hint("merge")
    flagged = join_dimension(counted, has_header, ["bill_no"], "left").join(has_credit, list(GROUP_KEYS), "left")
    no_h, no_c = F.col("_h").isNull(), F.col("_c").isNull()
    reason = F.when(no_h & no_c, "both").when(no_h, "no_header").otherwise("no_credit")
    return flagged.filter(no_h | no_c).select(*GROUP_KEYS, "lines", reason.alias("reason"))


def customer_topk(lines: DataFrame, headers: DataFrame, credit: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most unpaid eligible lines (ties: lower id)."""
    unpaid = eligible_counts(lines.filter("customer_no IS NOT NULL AND paid = 0"), headers, credit, "customer_no")
    per_customer = unpaid.groupBy("customer_no").agg(
        F.sum("unpaid_lines").alias("unpaid_lines"), F.count_distinct("bill_no").alias("bills")
    )
    top = per_customer.orderBy(F.col("unpaid_lines").desc(), F.col("customer_no").asc()).limit(k)
    return top.select(
        F.row_number()
        .over(_rank_window("unpaid_lines", "customer_no"))
        .cast("int")
        .alias("rank"),
        "customer_no",
        "unpaid_lines",
        "bills",
    )


def _rank_window(desc_col: str, asc_col: str):
    from pyspark.sql import Window

    return Window.orderBy(F.col(desc_col).desc(), F.col(asc_col).asc())


def installment_mix(lines: DataFrame, headers: DataFrame, credit: DataFrame) -> DataFrame:
    """Eligible lines, groups and share paid by plan length (months)."""
    # One row per group and plan length, so counting rows counts groups.
    return (
        eligible_counts(lines, headers, credit, "months")
        .groupBy("months")
        .agg(
            F.sum("lines").alias("lines"),
            F.count(F.lit(1)).alias("groups"),
            F.sum("paid_lines").alias("paid_lines"),
        )
        .withColumn("paid_share", (F.col("paid_lines") / F.col("lines")).cast("double"))
    )


def compare_status(old: DataFrame, new: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Billing groups whose rollup differs between two systems, with both sides' results.

    ``status`` is ``old_only``, ``new_only`` or ``changed``; ``differences``
    names the changed columns other than ``exclude``.
    """
    shown = ["last_installment", "paid_off", "hold_code"]
    found = keyed_diff(old, new, GROUP_KEYS, exclude, shown)
    status = F.when(F.col("status") == "left_only", "old_only").when(F.col("status") == "right_only", "new_only").otherwise("changed")
    return found.select(*GROUP_KEYS, status.alias("status"), F.col("changed_columns").alias("differences"),
                        *[F.col(f"{at}_{c}").alias(f"{side}_{c}") for c in shown for at, side in (("left", "old"), ("right", "new"))])
