"""Aggregation extracts: counts, sums and comparisons against aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import exact_mean, zero_if_null, tier, round_to_cents
from kithbook.reports.orders import is_above_mean
from kithbook.reports.summaries import leads_by_contact, orders_by_customer
from kithbook.schema import CONTACTS, INTERACTIONS, LEADS, ORDERS
from kithbook.sources.tables import Source, read_table


def _customer_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    return orders_by_customer(read_table(spark, source, ORDERS))


def leads_by_score_and_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Count leads by score and stage."""
    leads = read_table(spark, source, LEADS)
    return leads.groupBy("lead_score", "stage").agg(F.count("*").alias("lead_count"))


def interactions_per_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Count interactions per channel."""
    interactions = read_table(spark, source, INTERACTIONS)
    return interactions.groupBy("channel").agg(F.count("*").alias("interaction_count"))


def phones_per_company(spark: SparkSession, source: Source) -> DataFrame:
    """Count non-null phone numbers per raw company name; 0 if all are null."""
    contacts = read_table(spark, source, CONTACTS)
    return contacts.groupBy("company").agg(F.count("phone").alias("phone_count"))


def touched_contact_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct contact ids in the interactions table."""
    return read_table(spark, source, INTERACTIONS).select("contact_id").distinct()


def buyer_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact total order amount for each buyer."""
    return _customer_order_totals(spark, source).select("customer_id", "total_amount")


def buyer_totals_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each buyer's totals by status in a single pass; null for a status with no orders."""
    total_columns = ["paid_total", "pending_total", "refunded_total"]
    return _customer_order_totals(spark, source).select("customer_id", *total_columns)


def buyer_net_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's total net of refunds."""
    net_total = F.col("total_amount") - zero_if_null("refunded_total")
    return _customer_order_totals(spark, source).select(
        "customer_id", net_total.alias("net_total")
    )


def mean_order_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean order amount per status, rounded to cents."""
    orders = read_table(spark, source, ORDERS)
    return orders.groupBy("status").agg(
        round_to_cents(exact_mean("amount")).alias("avg_amount")
    )


def mean_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean order amount rounded to cents, or one null row if there are no orders."""
    return read_table(spark, source, ORDERS).agg(
        round_to_cents(exact_mean("amount")).alias("avg_amount")
    )


def mean_order_by_buyer(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's exact mean order amount, rounded once to cents (half away from zero)."""
    avg_amount = round_to_cents(F.col("mean_amount")).alias("avg_amount")
    return _customer_order_totals(spark, source).select("customer_id", avg_amount)


def contacts_never_won(spark: SparkSession, source: Source) -> DataFrame:
    """Return the contact ids that have leads, none of which is Won."""
    counts = leads_by_contact(read_table(spark, source, LEADS))
    return counts.filter(F.col("won_count") == 0).select("contact_id", "lead_count")


def buyers_in_arrears(spark: SparkSession, source: Source) -> DataFrame:
    """Return buyers whose pending total exceeds their paid total."""
    in_arrears = _customer_order_totals(spark, source).filter(
        F.col("pending_total") > zero_if_null("paid_total")
    )
    return in_arrears.select("customer_id", "pending_total")


def above_mean_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders above the overall mean amount, grouped by status."""
    orders = read_table(spark, source, ORDERS)
    above_mean_orders = orders.filter(is_above_mean(orders))
    return above_mean_orders.groupBy("status").agg(F.count("*").alias("order_count"))


def buyers_by_order_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count buyers by number of orders placed."""
    totals = _customer_order_totals(spark, source)
    return totals.groupBy("order_count").agg(F.count("*").alias("customer_count"))


def tier_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the buyer count and total order amount for each tier."""
    totals = _customer_order_totals(spark, source)
    tiered = totals.withColumn("tier", tier(F.col("total_amount")))
    return tiered.groupBy("tier").agg(
        F.count("*").alias("customer_count"),
        zero_if_null(F.sum("total_amount")).alias("total_amount"),
    )


def frequent_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Return buyers whose order count exceeds the mean across all buyers."""
    counts = _customer_order_totals(spark, source).select("customer_id", "order_count")
    return counts.filter(
        F.col("order_count") > counts.agg(exact_mean("order_count")).scalar()
    )
