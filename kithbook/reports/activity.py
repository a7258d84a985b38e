"""Reports on the frequency and recency of contact interactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.operators.joins import lookup
from kithbook.operators.latest import newest_first
from kithbook.reports.summaries import ACTIVITY_BY_NAME, CONTACTS_WITH_ACTIVITY
from kithbook.schema import INTERACTIONS
from kithbook.sources.tables import Source, read_table


def recent_activity(spark: SparkSession, source: Source, limit: int = 5) -> DataFrame:
    """Return the latest interactions of known contacts, with the contact's name.

    All results belong to the ``limit`` most recently active contacts. When there are that many, the
    earliest of their last interaction times is a lower bound, so older notes need not be read.
    """
    interactions = read_table(spark, source, INTERACTIONS)
    recent_contacts = (
        CONTACTS_WITH_ACTIVITY.read(spark, source)
        .filter(F.col("interaction_count").isNotNull())
        .orderBy(F.desc("recency"))
        .limit(limit)
        .select(
            "contact_id", "name", F.unix_micros("recency.received_at").alias("micros")
        )
        .toArrow()
    )
    if 0 < limit == len(recent_contacts):
        received_at = F.col("received_at")
        cutoff_micros = F.lit(recent_contacts["micros"][-1].as_py()).cast("bigint")
        interactions = interactions.filter(
            received_at.isNull() | (received_at >= F.timestamp_micros(cutoff_micros))
        )
    return (
        lookup(interactions, spark.createDataFrame(recent_contacts), "contact_id")
        .orderBy(*newest_first("received_at"))
        .limit(limit)
        .select("name", "channel", "notes", "received_at")
    )


def interactions_per_contact(spark: SparkSession, source: Source) -> DataFrame:
    """Count interactions per contact name (not id), highest first, including zero counts."""
    return ACTIVITY_BY_NAME.read(spark, source).orderBy(
        F.desc("interaction_count"), "name"
    )


def silent_contact_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return names with no interactions. A name shared with an active contact is excluded."""
    return ACTIVITY_BY_NAME.read(spark, source).filter(F.col("interaction_count") == 0)


def contacts_with_interactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return contacts with at least one interaction."""
    return _filter_contacts_by_activity(
        spark, source, F.col("interaction_count").isNotNull()
    )


def contacts_without_interactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return contacts with no interactions, matching by id rather than by name."""
    return _filter_contacts_by_activity(
        spark, source, F.col("interaction_count").isNull()
    )


def _filter_contacts_by_activity(
    spark: SparkSession, source: Source, condition: Column
) -> DataFrame:
    matching_contacts = CONTACTS_WITH_ACTIVITY.read(spark, source).filter(condition)
    return matching_contacts.select(F.col("contact_id").alias("id"), "name", "email")
