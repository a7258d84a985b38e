"""Streaming counts and totals, pre-aggregated before each shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import tier
from kithbook.functions.times import utc_date
from kithbook.operators.joins import lookup
from kithbook.operators.latest import recency
from kithbook.reports.summaries import customer_details
from kithbook.schema import CONTACTS, CUSTOMERS, INTERACTIONS, ORDERS
from kithbook.sources.tables import Source, read_tables
from kithbook.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    open_sink,
    read_stream,
    run_stream,
)
from kithbook.streaming.sink import Batch, StreamingTable

CONTACT_ACTIVITY = StreamingTable(
    "contact_activity",
    "contact_id bigint, interaction_count bigint, last_interaction_id bigint, "
    "last_channel string, last_received_at timestamp",
    keys=("contact_id",),
)
CUSTOMER_TIERS = StreamingTable(
    "customer_tiers",
    "customer_id bigint, name string, order_count bigint, lifetime_value decimal(20,2), "
    "tier string",
    keys=("customer_id",),
)
DAILY_COUNTS = StreamingTable(
    "daily_channel_counts",
    "activity_date date, channel string, interaction_count bigint, contact_count bigint, day int",
    keys=("activity_date", "channel"),
    part="day",
)
DAILY_CONTACTS = StreamingTable(
    "daily_contacts",
    "day int, channel string, contact_id bigint",
    keys=("day", "channel", "contact_id"),
    part="day",
)


def stream_contact_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally update each contact's interaction count and latest interaction."""
    sink = open_sink(spark, "stream_contact_activity", source, output, [INTERACTIONS])
    interaction = F.struct(
        F.col("id").alias("last_interaction_id"),
        F.col("channel").alias("last_channel"),
        F.col("received_at").alias("last_received_at"),
    )
    activity = (
        read_stream(spark, source, INTERACTIONS, pace)
        .groupBy("contact_id")
        .agg(
            F.count("*").alias("interaction_count"),
            F.max_by(interaction, recency("received_at")).alias("newest"),
        )
        .select("contact_id", "interaction_count", "newest.*")
    )
    run_stream(
        activity,
        sink,
        lambda batch_df, batch: batch.write({CONTACT_ACTIVITY: batch_df}),
        pace,
    )
    return sink.read(CONTACT_ACTIVITY)


def stream_customer_tiers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally update each customer's lifetime value and tier as their orders arrive."""
    sink = open_sink(
        spark, "stream_customer_tiers", source, output, [ORDERS, CUSTOMERS, CONTACTS]
    )
    totals = (
        read_stream(spark, source, ORDERS, pace)
        .groupBy("customer_id")
        .agg(F.count("*").alias("order_count"), F.sum("amount").alias("lifetime_value"))
        .withColumn("tier", tier(F.col("lifetime_value")))
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        customers = customer_details(*read_tables(spark, source, CUSTOMERS, CONTACTS))
        batch.write(
            {CUSTOMER_TIERS: lookup(batch_df, customers, "customer_id", "left")}
        )

    run_stream(totals, sink, process_batch, pace)
    return sink.read(CUSTOMER_TIERS)


def stream_daily_channel_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain exact counts of interactions and distinct contacts per UTC day and channel.

    Structured Streaming does not support exact distinct counts, so a second table tracks the
    contacts already counted. Each micro-batch reads only the day partitions it affects.
    """
    sink = open_sink(
        spark, "stream_daily_channel_counts", source, output, [INTERACTIONS]
    )
    interactions = (
        read_stream(spark, source, INTERACTIONS, pace)
        .filter(F.col("received_at").isNotNull())
        .select(
            F.unix_date(utc_date("received_at")).alias("day"), "channel", "contact_id"
        )
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        days = [day for (day,) in batch_df.select("day").distinct().collect()]
        seen_contacts = batch.read(DAILY_CONTACTS, days)
        new_contacts = batch.draft.materialize(
            batch_df.distinct().subtract(seen_contacts)
        )
        one, zero = F.lit(1), F.lit(0)
        count_columns = ("interaction_count", "contact_count")
        counts = (
            batch.read(DAILY_COUNTS, days)
            .select("day", "channel", *count_columns)
            .union(batch_df.select("day", "channel", one, zero))
            .union(new_contacts.select("day", "channel", zero, one))
            .groupBy("day", "channel")
            .agg(*(F.sum(name).alias(name) for name in count_columns))
            .withColumn("activity_date", F.date_from_unix_date("day"))
        )
        batch.write(
            {
                DAILY_COUNTS: batch.draft.materialize(counts),
                DAILY_CONTACTS: new_contacts,
            }
        )

    run_stream(interactions, sink, process_batch, pace)
    return sink.read(DAILY_COUNTS).drop("day")
