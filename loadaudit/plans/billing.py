"""Billing jobs over ``bill_lines``, ``bill_headers`` and ``credit_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadaudit.operators import billing as B
from loadaudit.sources.storage import checkpointed
from loadaudit.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "bill_lines"),
        read_table(spark, folder, "bill_headers"),
        read_table(spark, folder, "credit_lines"),
    )


def billing_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per bill, product and management number: customer, member, last
    installment, paid-off flag and hold code."""
    return B.billing_status(*_inputs(spark, folder))


def refresh_status(spark: SparkSession, stored: DataFrame, new_lines: DataFrame, lines: DataFrame,
                   headers: DataFrame, credit: DataFrame, path: str) -> DataFrame:
    """Write the rollup ``stored``, brought up to date with ``new_lines``, to ``path``; return the changed groups.

    ``lines`` holds all lines, the new ones included.  Only groups with new
    lines are rolled up again; the others are carried over as they are.
    """
    refreshed = checkpointed(B.refreshed_groups(new_lines, lines, headers, credit))
    carried = stored.join(refreshed.hint("merge"), list(B.GROUP_KEYS), "left_anti")
    carried.unionByName(refreshed).write.parquet(path)
    return B.status_changes(stored, refreshed)


def billing_paidoff_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which paid-off rule decided each billing group."""
    return B.paid_off_rules(*_inputs(spark, folder))


def billing_product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Groups, bills, paid-off and held groups and average last installment per product."""
    return B.product_summary(B.billing_status(*_inputs(spark, folder)))


def billing_hold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Billing groups, bills and customers per resulting hold code."""
    return B.hold_report(B.billing_status(*_inputs(spark, folder)))


def billing_orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Live billable lines the rollup drops for a missing header or credit key."""
    return B.orphan_lines(*_inputs(spark, folder))


def billing_customer_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty customers with the most unpaid eligible installment lines."""
    return B.customer_topk(*_inputs(spark, folder), 20)


def billing_installment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible lines by plan length: lines, groups and share paid."""
    return B.installment_mix(*_inputs(spark, folder))


def billing_hold_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Held billing groups per hold code and age of their oldest due line."""
    return B.hold_aging(*_inputs(spark, folder))
