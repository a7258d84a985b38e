"""Reports on orders and payments per customer, regardless of customer status."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import (
    GOLD_THRESHOLD,
    SILVER_THRESHOLD,
    exact_mean,
    tier,
    round_to_cents,
)
from kithbook.reports.summaries import NAMED_CUSTOMERS, SPENDING
from kithbook.schema import CUSTOMERS, MONEY_TOTAL, ORDERS
from kithbook.sources.tables import Source, read_tables


def orders_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per customer, highest first, including customers with no orders."""
    customers, orders = read_tables(spark, source, CUSTOMERS, ORDERS)
    # Aggregating the union of both tables needs one shuffle and no join.
    order_flags = orders.select(
        F.col("customer_id").alias("id"), F.lit(True).alias("is_order")
    )
    return (
        customers.unionByName(order_flags, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("contact_id").alias("contact_id"),
            F.count("is_order").alias("order_count"),
        )
        .dropna(subset="contact_id")
        .orderBy(F.desc("order_count"), "id")
    )


def high_average_customers(
    spark: SparkSession, source: Source, threshold: Decimal = Decimal(100)
) -> DataFrame:
    """Return customers whose mean order amount exceeds the threshold, highest first.

    The filter uses the unrounded mean, so a mean just above 100 qualifies but is shown as 100.00.
    """
    return (
        SPENDING.read(spark, source)
        .filter(F.col("mean_amount") > threshold)
        .orderBy(F.desc("mean_amount"), "customer_id")
        .select("customer_id", round_to_cents(F.col("mean_amount")).alias("avg_total"))
    )


def customer_tiers(
    spark: SparkSession,
    source: Source,
    gold: Decimal = GOLD_THRESHOLD,
    silver: Decimal = SILVER_THRESHOLD,
) -> DataFrame:
    """Return lifetime value and tier per customer with orders, including Pending and Refunded."""
    lifetime_value = F.col("total_amount")
    return (
        SPENDING.read(spark, source)
        .select(
            "customer_id",
            lifetime_value.alias("lifetime_value"),
            tier(lifetime_value, gold, silver).alias("tier"),
        )
        .orderBy(F.desc("lifetime_value"), "customer_id")
    )


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return order counts and totals per customer name (not id). Totals over no orders are null."""
    total_columns = ("total_amount", "paid_total", "pending_total")
    return (
        NAMED_CUSTOMERS.read(spark, source)
        .join(SPENDING.read(spark, source), "customer_id", "left")
        .groupBy("name")
        .agg(
            F.zeroifnull(F.sum("order_count")).alias("order_count"),
            *(
                F.sum(column).cast(MONEY_TOTAL).alias(column)
                for column in total_columns
            ),
        )
    )


def big_spenders(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose paid total exceeds the mean across paying customers.

    The mean excludes customers with no Paid orders. Customers who share a name are not merged.
    """
    paying_customers = (
        SPENDING.read(spark, source)
        .dropna(subset="paid_total")
        .join(NAMED_CUSTOMERS.read(spark, source), "customer_id")
        .select("name", "paid_total")
    )
    return paying_customers.filter(
        F.col("paid_total") > paying_customers.agg(exact_mean("paid_total")).scalar()
    )
