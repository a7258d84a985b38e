"""Parse raw interaction messages and append them to the interaction log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.payloads import json_fields
from kithbook.functions.times import DEFAULT_CLOCK, timestamp_literal, parse_instant
from kithbook.operators.joins import flag_matches
from kithbook.schema import CHANNELS, CONTACTS, INTERACTION_FEED, INTERACTIONS
from kithbook.sources.tables import Source
from kithbook.writes.loading import Load, run_load
from kithbook.writes.verdicts import Validator, salt_feed_key, judge


def judge_messages(
    messages: DataFrame,
    contacts: DataFrame,
    has_repeats: bool = True,
    judge: Validator = judge,
) -> DataFrame:
    """Deduplicate messages if ``has_repeats`` is set, then parse and validate each independently.

    Adds ``channel``, ``notes``, ``received_at``, ``reasons`` and ``states_time``, which
    distinguishes an explicit null timestamp in the payload from an omitted one.
    """
    fields = F.col("fields")
    contact_ids = contacts.select(F.col("id").alias("contact_id"))
    deduplicated_df = messages.distinct() if has_repeats else messages
    parsed_df = (
        flag_matches(
            deduplicated_df,
            contact_ids,
            salt_feed_key(messages, "contact_id"),
            "is_known",
        )
        .withColumn("fields", json_fields(F.col("payload")))
        .withColumns(
            {
                "channel": fields["channel"],
                "notes": fields["notes"],
                "received_at": parse_instant(fields["received_at"]),
                "states_time": F.map_contains_key(fields, "received_at"),
            }
        )
    )
    checks = {
        "bad_payload": fields.isNull(),
        "unknown_contact": ~F.col("is_known"),
        "bad_channel": ~F.col("channel").isin(*CHANNELS),
        "bad_time": fields["received_at"].isNotNull() & F.col("received_at").isNull(),
    }
    return judge(parsed_df, checks).drop("fields", "is_known")


def with_default_time(messages: DataFrame, default: Column) -> DataFrame:
    """Fill ``received_at`` where the payload omits it. Explicit nulls are preserved."""
    received_at = F.when(F.col("states_time"), F.col("received_at")).otherwise(default)
    return messages.withColumn("received_at", received_at)


INTERACTION_LOAD = Load(
    name="append_interactions",
    feed=INTERACTION_FEED,
    table=INTERACTIONS,
    lookups=(CONTACTS,),
    order=("message_id",),
    judge=judge_messages,
    convert=lambda messages, clock: with_default_time(
        messages, timestamp_literal(clock)
    ),
)


def append_interactions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    copy_log: bool = True,
    cluster: bool = False,
) -> DataFrame:
    """Append valid messages from known contacts to the log and return the inserted rows.

    The log is the largest table. With ``copy_log=False`` only new rows are published, so the cost
    scales with the feed size, but the log then depends on earlier output folders. Set ``cluster``
    to cluster the published rows by contact, at the cost of a sort.
    """
    return run_load(spark, INTERACTION_LOAD, source, output, clock, cluster, copy_log)
