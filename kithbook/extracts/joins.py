"""Extracts that join tables on their foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import zero_if_null
from kithbook.operators.joins import (
    flag_matches,
    lookup,
    filter_parents_with_children,
    filter_parents_without_children,
)
from kithbook.operators.skew import salted_key
from kithbook.reports.orders import with_mean_amount
from kithbook.reports.summaries import (
    accounts,
    activity_by_contact,
    contact_details,
    customer_contacts,
    customer_details,
    leads_by_contact,
)
from kithbook.schema import CONTACTS, CUSTOMERS, INTERACTIONS, LEADS, ORDERS
from kithbook.sources.tables import Source, read_table, read_tables


def leads_with_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead with its contact's name and email."""
    leads, contacts = read_tables(spark, source, LEADS, CONTACTS)
    joined = lookup(leads, contact_details(contacts), salted_key(leads, "contact_id"))
    return joined.select("id", "contact_id", "name", "email")


def contacts_with_customer_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return each contact with its customer id, which is null for non-customers."""
    contacts, customers = read_tables(spark, source, CONTACTS, CUSTOMERS)
    return contact_details(contacts).join(
        customer_contacts(customers), "contact_id", "left"
    )


def orders_with_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its buyer's email. The two smaller tables are joined first."""
    orders, customers, contacts = read_tables(
        spark, source, ORDERS, CUSTOMERS, CONTACTS
    )
    joined = lookup(
        orders, customer_details(customers, contacts), salted_key(orders, "customer_id")
    )
    return joined.select("id", "amount", "email")


def customer_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's interaction count and latest interaction time; null if it has none."""
    customers, interactions = read_tables(spark, source, CUSTOMERS, INTERACTIONS)
    columns = ("contact_id", "interaction_count", "last_interaction_at")
    activity = activity_by_contact(interactions).select(*columns)
    return customer_contacts(customers).join(activity, "contact_id", "left")


def orders_beside_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with the overall mean amount, using a scalar subquery to avoid a join."""
    return with_mean_amount(read_table(spark, source, ORDERS)).select(
        "id", "amount", "avg_amount"
    )


def customers_with_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with at least one order."""
    return filter_parents_with_children(
        *read_tables(spark, source, CUSTOMERS, ORDERS), "customer_id"
    )


def customers_without_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with no orders. Avoids NOT IN, which would broadcast all orders."""
    return filter_parents_without_children(
        *read_tables(spark, source, CUSTOMERS, ORDERS), "customer_id"
    )


def lead_customer_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead with a flag indicating whether its contact is a customer."""
    leads, customers = read_tables(spark, source, LEADS, CUSTOMERS)
    customer_contact_ids = customers.select("contact_id")
    flagged = flag_matches(
        leads, customer_contact_ids, salted_key(leads, "contact_id"), "is_customer"
    )
    return flagged.select("id", "contact_id", "is_customer")


def lifetime_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's lifetime value, or 0.00 if it has no orders."""
    return accounts(*read_tables(spark, source, CUSTOMERS, ORDERS)).select(
        "customer_id", zero_if_null("total_amount").alias("lifetime_value")
    )


def leads_per_contact(spark: SparkSession, source: Source) -> DataFrame:
    """Count leads per contact, using a single aggregation instead of a correlated subquery."""
    contacts, leads = read_tables(spark, source, CONTACTS, LEADS)
    joined = contact_details(contacts).join(
        leads_by_contact(leads), "contact_id", "left"
    )
    return joined.select("contact_id", F.zeroifnull("lead_count").alias("lead_count"))


def leads_beside_interactions(spark: SparkSession, source: Source) -> DataFrame:
    """Count leads and interactions per contact id, aggregating before the join to avoid fan-out."""
    leads, interactions = read_tables(spark, source, LEADS, INTERACTIONS)
    joined = leads_by_contact(leads).join(
        activity_by_contact(interactions), "contact_id", "left"
    )
    return joined.select("contact_id", "lead_count", "interaction_count").fillna(0)
