"""Contact 360 report combining all five tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import zero_if_null
from kithbook.operators.joins import lookup
from kithbook.operators.skew import salted_key
from kithbook.reports.summaries import (
    LEAD_ACTIVITY,
    NAMED_CUSTOMERS,
    NAMED_LEADS,
    CONTACTS_WITH_ACTIVITY,
    SPENDING,
    Summary,
    contact_details,
    customer_contacts,
    lead_details,
)
from kithbook.schema import CONTACTS, CUSTOMERS, LEADS
from kithbook.sources.tables import Source, read_tables


def contact_360(spark: SparkSession, source: Source) -> DataFrame:
    """Return every contact with lead stage, customer flag, lifetime value and last channel.

    Rows are sorted by lifetime value, descending. A contact has one row per lead, each repeating
    its lifetime value, so that column must not be summed.
    """
    return (
        PROFILES.read(spark, source)
        .orderBy(F.desc("lifetime_value"), "name", F.coalesce("lead_id", "contact_id"))
        .select("name", "lead_stage", "is_customer", "lifetime_value", "last_channel")
    )


def contact_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows of :func:`contact_360` unsorted, with email, contact ID and lead ID."""
    return (
        DENORMALIZED_CONTACTS.read(spark, source)
        .filter(F.col("is_lead") | ~F.col("has_leads"))
        .withColumn("account", F.explode_outer("accounts"))
        .select(
            "contact_id",
            F.col("id").alias("lead_id"),
            F.col("stage").alias("lead_stage"),
            "email",
            "name",
            F.col("account.customer_id").isNotNull().alias("is_customer"),
            zero_if_null("account.total_amount").alias("lifetime_value"),
            "last_channel",
        )
    )


def _build_denormalized_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per contact plus one row per lead, each with all contact attributes.

    Names and emails make up most of the data that reports join, so they are joined once here.
    """
    contacts, leads, customers = read_tables(spark, source, CONTACTS, LEADS, CUSTOMERS)
    accounts = (
        customer_contacts(customers)
        .join(SPENDING.read(spark, source), "customer_id", "left")
        .groupBy("contact_id")
        .agg(F.collect_list(F.struct("customer_id", "total_amount")).alias("accounts"))
    )
    enriched_contacts = CONTACTS_WITH_ACTIVITY.read(spark, source).join(
        accounts, "contact_id", "left"
    )
    # Spark cannot split skewed partitions on the right side of a left join, and leads can be skewed
    # by contact_id. Build the contact and lead rows first to keep the skew on the left side.
    contact_rows = (
        contacts.select(
            F.col("id").alias("contact_id"), F.lit(False).alias("has_leads")
        )
        .union(leads.select("contact_id", F.lit(True)))
        .groupBy("contact_id")
        .agg(F.max("has_leads").alias("has_leads"), F.lit(False).alias("is_lead"))
    )
    lead_rows = lead_details(leads).withColumn("is_lead", F.lit(True))
    all_rows = lead_rows.unionByName(contact_rows, allowMissingColumns=True)
    denormalized = lookup(all_rows, enriched_contacts, salted_key(leads, "contact_id"))
    null_key_contacts = contact_details(contacts).filter(F.col("contact_id").isNull())
    return denormalized.unionByName(
        null_key_contacts.withColumn("is_lead", F.lit(False)), allowMissingColumns=True
    )


def _split_denormalized_contacts(sheet: DataFrame) -> dict[str, DataFrame]:
    leads = sheet.filter("is_lead")
    contacts = sheet.filter(~F.col("is_lead"))
    customer_id = F.explode("accounts.customer_id").alias("customer_id")
    return {
        CONTACTS_WITH_ACTIVITY.name: contacts,
        NAMED_CUSTOMERS.name: contacts.select("contact_id", customer_id, "name"),
        NAMED_LEADS.name: leads,
        LEAD_ACTIVITY.name: leads,
    }


DENORMALIZED_CONTACTS = Summary(
    "contact_sheet", _build_denormalized_contacts, _split_denormalized_contacts
)
PROFILES = Summary("contact_profiles", contact_profiles)
