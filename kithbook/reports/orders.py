"""Reports with one row per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import exact_mean, round_to_cents
from kithbook.operators.joins import lookup
from kithbook.operators.latest import newest_first, latest_per_key
from kithbook.operators.skew import salted_key
from kithbook.reports.summaries import NAMED_CUSTOMERS
from kithbook.schema import MONEY, ORDERS
from kithbook.sources.tables import Source, read_table


def orders_for_customer(
    spark: SparkSession, source: Source, customer_id: int = 42
) -> DataFrame:
    """Return all orders for a customer. On a clustered table this reads only a few row groups."""
    return read_table(spark, source, ORDERS).filter(F.col("customer_id") == customer_id)


def orders_by_status(
    spark: SparkSession, source: Source, status: str = "Paid"
) -> DataFrame:
    """All orders of one status."""
    return read_table(spark, source, ORDERS).filter(F.col("status") == status)


def order_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders of known customers, with the customer's name, newest first."""
    orders = read_table(spark, source, ORDERS)
    return (
        lookup(
            orders,
            NAMED_CUSTOMERS.read(spark, source),
            salted_key(orders, "customer_id"),
        )
        .orderBy(*newest_first("created_at"))
        .select("name", "description", "amount", "status", "created_at")
    )


def latest_order_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest order for each known customer, sorted by customer id."""
    orders = read_table(spark, source, ORDERS)
    return (
        latest_per_key(orders, "customer_id", "created_at")
        .join(NAMED_CUSTOMERS.read(spark, source), "customer_id")
        .select("customer_id", "name", "description", "amount", "created_at")
        .orderBy("customer_id")
    )


def is_above_mean(orders: DataFrame) -> Column:
    """Return whether ``amount`` is strictly greater than the unrounded mean of ``orders``.

    Amounts are whole cents, so comparing against the mean floored to cents is equivalent and
    avoids casting every amount to a wider decimal type.
    """
    return (
        F.col("amount")
        > orders.agg(F.floor(exact_mean("amount"), 2).cast(MONEY)).scalar()
    )


def above_average_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose amount exceeds the overall mean, largest first."""
    orders = read_table(spark, source, ORDERS)
    return (
        orders.filter(is_above_mean(orders))
        .select("id", "customer_id", "description", "amount", "status")
        .orderBy(F.desc("amount"), "id")
    )


def with_mean_amount(orders: DataFrame) -> DataFrame:
    """Add ``avg_amount``, the overall mean amount rounded to cents, to every order."""
    return orders.withColumn(
        "avg_amount", orders.agg(round_to_cents(exact_mean("amount"))).scalar()
    )


def order_vs_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's difference from the mean amount, after rounding the mean to cents."""
    difference = F.col("amount") - F.col("avg_amount")
    return (
        with_mean_amount(read_table(spark, source, ORDERS))
        .select(
            "id",
            "description",
            "amount",
            "avg_amount",
            difference.alias("diff_from_avg"),
        )
        .orderBy(F.desc("amount"), "id")
    )
