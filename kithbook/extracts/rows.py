"""Single-table extracts: filters, projections and sorts."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import GOLD_THRESHOLD, tier
from kithbook.functions.times import DEFAULT_CLOCK, timestamp_literal, utc_date
from kithbook.operators.latest import newest_first, latest_per_key
from kithbook.schema import (
    CONTACTS,
    CUSTOMERS,
    INTERACTIONS,
    LEADS,
    ORDERS,
    PROMISING_SCORES,
)
from kithbook.sources.tables import Source, read_table


def lead_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead's id and stage under the report column names, with an ``is_won`` flag."""
    return read_table(spark, source, LEADS).select(
        F.col("id").alias("lead_id"),
        F.col("stage").alias("lead_stage"),
        (F.col("stage") == "Won").alias("is_won"),
    )


def leads_at_stage(
    spark: SparkSession, source: Source, stage: str = "Won"
) -> DataFrame:
    """Return leads at the given stage."""
    return read_table(spark, source, LEADS).filter(F.col("stage") == stage)


def large_orders(
    spark: SparkSession, source: Source, least: Decimal = GOLD_THRESHOLD
) -> DataFrame:
    """Return orders with an amount of ``least`` or more (default: the Gold tier threshold)."""
    return read_table(spark, source, ORDERS).filter(F.col("amount") >= least)


def promising_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Return leads scored Hot or Warm."""
    return read_table(spark, source, LEADS).filter(
        F.col("lead_score").isin(*PROMISING_SCORES)
    )


def phone_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return contacts with a non-null phone number."""
    contacts = read_table(spark, source, CONTACTS)
    return contacts.filter(F.col("phone").isNotNull()).select("id", "name", "phone")


def order_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each order a tier based on its amount alone."""
    orders = read_table(spark, source, ORDERS)
    return orders.select("id", "amount", tier(F.col("amount")).alias("tier"))


def stage_snapshot(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Snapshot lead stages, using ``clock`` as a timestamp that stays fixed on recomputation."""
    return read_table(spark, source, LEADS).select(
        "id", "stage", timestamp_literal(clock).alias("seen_at")
    )


def customer_tenure(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return each customer's tenure in days as of the UTC date of ``clock``."""
    as_of_date = utc_date(timestamp_literal(clock))
    return read_table(spark, source, CUSTOMERS).select(
        "id",
        as_of_date.alias("seen_on"),
        F.datediff(as_of_date, "since").alias("tenure_days"),
    )


def last_touch_per_contact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest interaction for each contact id."""
    interactions = read_table(spark, source, INTERACTIONS).drop("notes")
    return latest_per_key(interactions, "contact_id", "received_at")


def address_book(spark: SparkSession, source: Source) -> DataFrame:
    """Return contacts sorted by email. The key is unique, so it needs no tiebreaker against skew."""
    return read_table(spark, source, CONTACTS).select("email", "name").orderBy("email")


def orders_newest_first(spark: SparkSession, source: Source) -> DataFrame:
    """Return all orders, newest first. The id breaks timestamp ties within a write batch."""
    return read_table(spark, source, ORDERS).orderBy(*newest_first("created_at"))


def largest_orders(spark: SparkSession, source: Source, limit: int = 5) -> DataFrame:
    """Return the largest orders by amount. A per-partition top-k avoids a full sort."""
    return (
        read_table(spark, source, ORDERS).orderBy(F.desc("amount"), "id").limit(limit)
    )
