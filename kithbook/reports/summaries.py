"""Shared aggregates, with one row per key, used to build the reports.

Each exposes more columns than most callers need; Spark prunes the unused ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import exact_mean, total_with_status
from kithbook.operators.joins import lookup
from kithbook.operators.latest import recency
from kithbook.operators.skew import salted_key
from kithbook.schema import (
    CONTACTS,
    CUSTOMERS,
    INTERACTIONS,
    LEADS,
    OPEN_STAGES,
    ORDERS,
)
from kithbook.sources.tables import Source, read_table, read_tables


@dataclass(frozen=True)
class Summary:
    """A derived table shared by several reports.

    A job that publishes multiple reports computes it once and passes it in through their source.
    The job also passes in ``parts``: other summaries derivable from this one, keyed by name.
    """

    name: str
    compute: Callable[[SparkSession, Source], DataFrame]
    parts: Callable[[DataFrame], Mapping[str, DataFrame]] = lambda df: {}

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        if isinstance(source, Mapping) and self.name in source:
            return source[self.name]
        return self.compute(spark, source)


def contact_details(contacts: DataFrame) -> DataFrame:
    """Select the ``contact_id``, ``name`` and ``email`` of each contact."""
    return contacts.select(F.col("id").alias("contact_id"), "name", "email")


def customer_contacts(customers: DataFrame) -> DataFrame:
    """Select the ``customer_id`` and ``contact_id`` of each customer."""
    return customers.select(F.col("id").alias("customer_id"), "contact_id")


def customer_details(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Inner join customers to contacts, returning both IDs, name and email."""
    return customer_contacts(customers).join(contact_details(contacts), "contact_id")


def activity_by_contact(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("contact_id").agg(
        F.count("*").alias("interaction_count"),
        F.max("received_at").alias("last_interaction_at"),
        F.max(recency("received_at")).alias("recency"),
        F.max_by("channel", recency("received_at")).alias("last_channel"),
    )


def leads_by_contact(leads: DataFrame) -> DataFrame:
    return leads.groupBy("contact_id").agg(
        F.count("*").alias("lead_count"),
        F.count_if(F.col("stage").isin(*OPEN_STAGES)).alias("open_lead_count"),
        F.count_if(F.col("stage") == "Won").alias("won_count"),
    )


def orders_by_customer(orders: DataFrame) -> DataFrame:
    """Aggregate orders by ``customer_id``. The total for a status with no orders is null."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.sum("amount").alias("total_amount"),
        exact_mean("amount").alias("mean_amount"),
        total_with_status("Paid").alias("paid_total"),
        total_with_status("Pending").alias("pending_total"),
        total_with_status("Refunded").alias("refunded_total"),
    )


def accounts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's IDs and order aggregates (null for customers with no orders)."""
    return customer_contacts(customers).join(
        orders_by_customer(orders), "customer_id", "left"
    )


def lead_details(leads: DataFrame) -> DataFrame:
    """Select the lead columns that reports display or sort by."""
    return leads.select(
        "id", "contact_id", "lead_score", "stage", "source", "updated_at"
    )


def _build_contacts_with_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Left join contacts to their activity, which is null for contacts with no interactions."""
    activity = ACTIVITY.read(spark, source).drop("last_interaction_at")
    return contact_details(read_table(spark, source, CONTACTS)).join(
        activity, "contact_id", "left"
    )


def _build_named_customers(spark: SparkSession, source: Source) -> DataFrame:
    return customer_details(*read_tables(spark, source, CUSTOMERS, CONTACTS)).drop(
        "email"
    )


def _build_named_leads(spark: SparkSession, source: Source) -> DataFrame:
    contacts, leads = read_tables(spark, source, CONTACTS, LEADS)
    return lookup(
        lead_details(leads), contact_details(contacts), salted_key(leads, "contact_id")
    )


def _build_lead_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich leads with contact details and ``interaction_count`` (null if no interactions)."""
    leads = read_table(spark, source, LEADS)
    contacts = CONTACTS_WITH_ACTIVITY.read(spark, source).select(
        "contact_id", "name", "email", "interaction_count"
    )
    return lookup(lead_details(leads), contacts, salted_key(leads, "contact_id"))


def _build_activity_by_name(spark: SparkSession, source: Source) -> DataFrame:
    total = F.zeroifnull(F.sum("interaction_count")).alias("interaction_count")
    return CONTACTS_WITH_ACTIVITY.read(spark, source).groupBy("name").agg(total)


ACTIVITY = Summary(
    "contact_activity",
    lambda spark, source: activity_by_contact(read_table(spark, source, INTERACTIONS)),
)
SPENDING = Summary(
    "customer_spending",
    lambda spark, source: orders_by_customer(read_table(spark, source, ORDERS)),
)
CONTACTS_WITH_ACTIVITY = Summary("people", _build_contacts_with_activity)
ACTIVITY_BY_NAME = Summary("name_activity", _build_activity_by_name)
NAMED_CUSTOMERS = Summary("named_customers", _build_named_customers)
NAMED_LEADS = Summary("named_leads", _build_named_leads)
LEAD_ACTIVITY = Summary(
    "lead_activity", _build_lead_activity, lambda df: {NAMED_LEADS.name: df}
)
