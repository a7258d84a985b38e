"""Merge contacts whose emails match, ignoring case and leading or trailing spaces."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.text import folded
from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.matching.groups import find_duplicate_key_groups
from kithbook.operators.joins import lookup, filter_parents_without_children
from kithbook.operators.skew import salted_key
from kithbook.reports.summaries import (
    accounts,
    activity_by_contact,
    customer_contacts,
    leads_by_contact,
)
from kithbook.schema import (
    CONTACTS,
    CUSTOMERS,
    INTERACTIONS,
    LEADS,
    ORDERS,
    STORED_TABLES,
)
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import Source, read_with_stored_schema, read_tables
from kithbook.writes.rows import update_rows, used_ids


def merge_duplicate_contacts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Merge each group of duplicate contacts into its lowest id and return a summary per survivor.

    The group's interactions, leads and lowest-id customer are reassigned to the surviving contact,
    and the other customers' orders to that customer. All five tables are published, along with
    ``removed_contacts`` and ``removed_customers``, which map each removed id to its surviving id.
    Removed ids are never reused.
    """

    def remap_foreign_key(df: DataFrame, id_mapping: DataFrame, key: str) -> DataFrame:
        return update_rows(df, id_mapping, salted_key(df, key), clock)

    def build(staging: Draft) -> None:
        contacts, interactions, leads, customers, orders = (
            read_with_stored_schema(spark, source, table) for table in STORED_TABLES
        )
        contact_mapping = staging.write(
            "removed_contacts", _build_contact_id_mapping(contacts)
        )
        remapped_customers = update_rows(
            customers, contact_mapping, "contact_id", clock
        )
        customer_mapping = staging.write(
            "removed_customers", _build_customer_id_mapping(remapped_customers)
        )
        staging.write_all(
            {
                INTERACTIONS.name: remap_foreign_key(
                    interactions, contact_mapping, "contact_id"
                ),
                LEADS.name: remap_foreign_key(leads, contact_mapping, "contact_id"),
                ORDERS.name: remap_foreign_key(orders, customer_mapping, "customer_id"),
                CONTACTS.name: filter_parents_without_children(
                    contacts, contact_mapping, "contact_id"
                ),
                CUSTOMERS.name: filter_parents_without_children(
                    remapped_customers, customer_mapping, "customer_id"
                ),
                **used_ids(spark, source),
            }
        )

    output_dir = run_step(
        spark,
        "merge_duplicate_contacts",
        source,
        output,
        STORED_TABLES,
        build,
        clock=clock,
    )
    return _summarize_surviving_contacts(spark, output_dir)


def _build_contact_id_mapping(contacts: DataFrame) -> DataFrame:
    contact_keys = contacts.select(
        F.col("id").alias("contact_id"), folded("email").alias("key")
    )
    return (
        find_duplicate_key_groups(contact_keys)
        .filter(F.col("contact_id") != F.col("group_id"))
        .select("contact_id", F.col("group_id").alias("new_contact_id"))
    )


def _build_customer_id_mapping(customers: DataFrame) -> DataFrame:
    """Map each duplicate customer to the lowest customer id for the same contact."""
    survivors = (
        customers.groupBy("contact_id")
        .agg(F.min("id").alias("new_customer_id"), F.count("*").alias("customer_count"))
        .filter(F.col("customer_count") > 1)
    )
    return (
        lookup(customer_contacts(customers), survivors, "contact_id")
        .filter(F.col("customer_id") != F.col("new_customer_id"))
        .select("customer_id", "new_customer_id")
    )


def _summarize_surviving_contacts(spark: SparkSession, output_dir: str) -> DataFrame:
    _, interactions, leads, customers, orders = read_tables(
        spark, output_dir, *STORED_TABLES
    )
    count_columns = ["interaction_count", "lead_count", "order_count"]
    return (
        read_output(spark, output_dir, "removed_contacts")
        .groupBy(F.col("new_contact_id").alias("contact_id"))
        .agg(F.count("*").alias("removed_contacts"))
        .join(activity_by_contact(interactions), "contact_id", "left")
        .join(leads_by_contact(leads), "contact_id", "left")
        .join(accounts(customers, orders), "contact_id", "left")
        .select("contact_id", "removed_contacts", "customer_id", *count_columns)
        .fillna(0, count_columns)
    )
