"""Contact history: event timelines, sessionization and change tracking."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.times import floor_divide, to_micros, micros_between
from kithbook.operators.joins import lookup, union_all
from kithbook.operators.running import (
    preceding_max,
    last_seen,
    previous_row,
    running_total,
    with_running_measures,
)
from kithbook.operators.skew import salted_key
from kithbook.reports.summaries import customer_contacts
from kithbook.schema import CONTACT_IMPORTS, CONTACTS, INTERACTIONS, STORED_TABLES
from kithbook.sources.tables import Source, read_table, read_tables
from kithbook.sources.workspace import materialize
from kithbook.writes.contacts import validate_contact_imports
from kithbook.writes.verdicts import accepted

# Tie-break order for events with the same timestamp.
EVENT_KINDS = ("contact", "lead", "customer", "order", "interaction")


def contact_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return every stored row linked to an existing contact as an event, numbered per contact.

    Events are ordered chronologically, with null timestamps last.
    """
    contacts, interactions, leads, customers, orders = read_tables(
        spark, source, *STORED_TABLES
    )
    keyed_contacts_df = contacts.withColumn("contact_id", F.col("id"))
    contact_orders_df = lookup(
        orders, customer_contacts(customers), salted_key(orders, "customer_id")
    )
    events_df = union_all(
        [
            _to_events(keyed_contacts_df, "contact", "created_at", F.lit(None)),
            _to_events(leads, "lead", "created_at", F.col("stage")),
            _to_events(customers, "customer", "created_at", F.col("status")),
            materialize(
                _to_events(contact_orders_df, "order", "created_at", F.col("status"))
            ),
            _to_events(interactions, "interaction", "received_at", F.col("channel")),
        ]
    )
    # Each existing contact gets a marker row that sorts before its events. Orphaned events have no
    # marker, so they can be dropped without shuffling every event a second time for a join.
    marked_df = events_df.unionByName(
        keyed_contacts_df.select("contact_id"), allowMissingColumns=True
    )
    is_event = F.col("row_id").isNotNull()
    numbered_df = with_running_measures(
        marked_df,
        ["contact_id"],
        [is_event, F.isnull("event_at"), "event_at", "kind_rank", "row_id"],
        event_number=running_total(is_event.cast("int")),
        markers=running_total((~is_event).cast("int")),
    )
    kind = F.get(F.lit(list(EVENT_KINDS)), "kind_rank").alias("kind")
    return numbered_df.filter(is_event & (F.col("markers") > 0)).select(
        "contact_id", "event_number", kind, "row_id", "event_at", "detail"
    )


def _to_events(df: DataFrame, kind: str, time_col: str, detail: Column) -> DataFrame:
    return df.select(
        "contact_id",
        F.lit(EVENT_KINDS.index(kind)).alias("kind_rank"),
        F.col("id").alias("row_id"),
        F.col(time_col).alias("event_at"),
        detail.cast("string").alias("detail"),
    )


def interaction_sessions(
    spark: SparkSession, source: Source, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each contact's timestamped interactions, splitting on inactivity over ``gap``.

    Interactions are pre-aggregated into gap-sized time buckets, which cannot span two sessions.
    The running measures then process one row per bucket and channel, and can split a skewed
    contact across partitions.
    """
    time_bucket = floor_divide(F.unix_micros("received_at"), to_micros(gap) + 1)
    buckets_df = materialize(
        read_table(spark, source, INTERACTIONS)
        .filter(F.col("received_at").isNotNull())
        .groupBy("contact_id", time_bucket.alias("slot"), "channel")
        .agg(
            F.min(F.struct("received_at", "id")).alias("first"),
            F.max("received_at").alias("ended_at"),
            F.count("*").alias("interaction_count"),
        )
    )
    window_args = ["contact_id"], ["first.received_at", "first.id"]
    is_same_session = micros_between("quiet_since", "first.received_at") <= to_micros(
        gap
    )
    session_start = F.when(is_same_session, None).otherwise(
        F.struct("first.received_at", "channel")
    )
    buckets_df = with_running_measures(
        buckets_df, *window_args, quiet_since=preceding_max(F.col("ended_at"))
    )
    metrics = {
        "ended_at": F.max("ended_at"),
        "interaction_count": F.sum("interaction_count"),
        "channel_count": F.count_distinct("channel"),
    }
    return (
        with_running_measures(
            materialize(buckets_df), *window_args, opening=last_seen(session_start)
        )
        .groupBy(
            "contact_id",
            F.col("opening.received_at").alias("started_at"),
            F.col("opening.channel").alias("first_channel"),
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("contact_id", "started_at", *metrics, "first_channel")
    )


def contact_change_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the contact insert or update each import line would apply, with old and new values.

    Lines from rejected batches and lines that change neither company nor phone are omitted.
    """
    contacts, imports = read_tables(spark, source, CONTACTS, CONTACT_IMPORTS)
    tracked_fields = F.struct("company", "phone")
    accepted_df = materialize(
        accepted(validate_contact_imports(imports)).select(
            "line_id", "batch_id", "email", "company", "phone"
        )
    )
    lagged_df = with_running_measures(
        accepted_df, ["email"], ["batch_id"], before=previous_row("company", "phone")
    )
    stored_df = contacts.select("email", tracked_fields.alias("stored"))
    old_values = F.coalesce("before", "stored")
    return (
        lookup(
            lagged_df,
            stored_df,
            salted_key(imports, "email", spread_by="line_id"),
            "left",
        )
        .filter(~old_values.eqNullSafe(tracked_fields))
        .select(
            "line_id",
            "batch_id",
            "email",
            F.when(old_values.isNull(), "insert")
            .otherwise("update")
            .alias("change_kind"),
            old_values["company"].alias("old_company"),
            F.col("company").alias("new_company"),
            old_values["phone"].alias("old_phone"),
            F.col("phone").alias("new_phone"),
        )
    )
