"""Lifecycle analytics for contacts, from first touch to paying customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import zero_if_null
from kithbook.functions.text import folded
from kithbook.functions.times import utc_month
from kithbook.reports.summaries import (
    accounts,
    activity_by_contact,
    customer_contacts,
    leads_by_contact,
)
from kithbook.schema import CUSTOMERS, LEADS, STORED_TABLES
from kithbook.sources.tables import Source, read_tables


def _contacts_with_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Join contacts to their summaries, keeping one row per contact to avoid double counting."""
    contacts, interactions, leads, customers, orders = read_tables(
        spark, source, *STORED_TABLES
    )
    return (
        contacts.withColumnRenamed("id", "contact_id")
        .join(activity_by_contact(interactions), "contact_id", "left")
        .join(leads_by_contact(leads), "contact_id", "left")
        .join(accounts(customers, orders), "contact_id", "left")
    )


def lifecycle_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the contacts in each monthly cohort that ever entered each funnel stage.

    The stages (reached, lead, won, customer, paying) are evaluated independently, so a customer
    without a Won lead still counts as a customer.
    """
    return (
        _contacts_with_summaries(spark, source)
        .groupBy(utc_month("created_at").alias("cohort_month"))
        .agg(
            F.count("*").alias("contact_count"),
            F.count("interaction_count").alias("reached_count"),
            F.count("lead_count").alias("lead_count"),
            F.count_if(F.col("won_count") > 0).alias("won_count"),
            F.count("customer_id").alias("customer_count"),
            F.count("paid_total").alias("paying_count"),
        )
    )


def company_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Total contacts, open leads, customers, interactions and revenue by normalized company."""
    return (
        _contacts_with_summaries(spark, source)
        .filter(F.trim("company") != "")
        .groupBy(folded("company").alias("company_key"))
        .agg(
            F.count("*").alias("contact_count"),
            F.zeroifnull(F.sum("open_lead_count")).alias("open_lead_count"),
            F.count("customer_id").alias("customer_count"),
            F.zeroifnull(F.sum("interaction_count")).alias("interaction_count"),
            zero_if_null(F.sum("paid_total")).alias("paid_total"),
            F.max("last_interaction_at").alias("last_interaction_at"),
        )
    )


def won_lead_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find contacts that have a Won lead but no customer record, or vice versa."""
    leads, customers = read_tables(spark, source, LEADS, CUSTOMERS)
    is_customer = F.col("customer_id").isNotNull()
    return (
        leads_by_contact(leads)
        .join(customer_contacts(customers), "contact_id", "full")
        .fillna(0, ["lead_count", "won_count"])
        .filter(is_customer != (F.col("won_count") > 0))
        .select(
            "contact_id",
            F.when(is_customer, "no_won_lead")
            .otherwise("not_promoted")
            .alias("finding"),
            "customer_id",
            "lead_count",
            "won_count",
        )
    )
