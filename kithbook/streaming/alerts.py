"""Alerts on promising leads that get no interaction within the grace period.

A stream-stream join would need a watermark, and so would drop late interactions. It would also
pair every lead of a busy contact with all its interactions. Instead, time is split into buckets as
long as the grace period, and only a contact's first and last interaction per bucket are kept. A
grace period spans the end of one bucket and the start of the next, so two lookups are enough.

All three tables are partitioned by time, and a micro-batch reads only the partitions it needs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.times import (
    DEFAULT_CLOCK,
    MICROS_PER_DAY,
    floor_divide,
    to_micros,
    timestamp_literal,
)
from kithbook.operators.joins import lookup, union_all
from kithbook.operators.skew import salted_key
from kithbook.schema import INTERACTIONS, LEADS, PROMISING_SCORES
from kithbook.sources.tables import Source
from kithbook.streaming.clock import read_ticks, tick
from kithbook.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    open_sink,
    read_stream,
    run_stream,
)
from kithbook.streaming.sink import Batch, StreamingTable

ALERTS = StreamingTable(
    "alerts",
    "lead_id bigint, contact_id bigint, lead_score string, created_at timestamp, "
    "due_at timestamp, part bigint, is_withdrawn boolean",
    keys=("lead_id",),
    removed_flag="is_withdrawn",
    part="part",
)
# Unanswered leads that are not due yet.
PENDING_ALERTS = replace(ALERTS, name="waiting")
INTERACTION_BOUNDS = StreamingTable(
    "touches",
    "contact_id bigint, slot bigint, part bigint, first_at timestamp, last_at timestamp",
    keys=("contact_id", "slot"),
    part="part",
)


@dataclass(frozen=True)
class _TimeBuckets:
    """Buckets one microsecond longer than the grace period, in partitions of at least a day."""

    grace: int

    @property
    def part_length(self) -> int:
        return (self.grace + 1) * math.ceil(MICROS_PER_DAY / (self.grace + 1))

    def slot(self, timestamp: Column | str) -> Column:
        return floor_divide(F.unix_micros(timestamp), self.grace + 1)

    def part(self, timestamp: Column | str) -> Column:
        return floor_divide(F.unix_micros(timestamp), self.part_length)


def stream_unanswered_leads(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    pace: Pace = CATCH_UP_TRIGGER,
    grace: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Maintain a table of Hot and Warm leads with no interaction in their ``grace`` period.

    An alert is raised once that period has expired as of ``clock``, or as of wall-clock time in a
    long-running job. A late-arriving interaction from within the period retracts the alert.
    Returns the alerts due by ``clock``.
    """
    input_tables = [LEADS, INTERACTIONS]
    sink = open_sink(
        spark, "stream_unanswered_leads", source, output, input_tables, grace=grace
    )
    buckets = _TimeBuckets(to_micros(grace))
    promising_leads = (
        read_stream(spark, source, LEADS, pace)
        .filter(
            F.col("lead_score").isin(*PROMISING_SCORES)
            & F.col("created_at").isNotNull()
        )
        .select(F.col("id").alias("lead_id"), "contact_id", "lead_score", "created_at")
        .withColumn(
            "due_at", F.timestamp_micros(F.unix_micros("created_at") + buckets.grace)
        )
    )
    interactions = (
        read_stream(spark, source, INTERACTIONS, pace)
        .filter(F.col("received_at").isNotNull())
        .select("contact_id", "received_at")
    )
    is_due = F.col("due_at") <= timestamp_literal(clock)
    tick(sink, datetime.now(UTC) if pace.interval else clock)
    events = (
        promising_leads.unionByName(interactions, allowMissingColumns=True)
        .withColumn("part", buckets.part(F.coalesce("created_at", "received_at")))
        .unionByName(read_ticks(sink), allowMissingColumns=True)
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch.write(_compute_changes(batch_df, batch, buckets))
        if pace.interval:
            tick(sink, datetime.now(UTC))

    run_stream(events, sink, process_batch, pace)
    return (
        sink.read(ALERTS)
        .filter(is_due)
        .select("lead_id", "contact_id", "lead_score", "due_at")
    )


def _compute_changes(
    events: DataFrame, batch: Batch, buckets: _TimeBuckets
) -> dict[StreamingTable, DataFrame]:
    is_lead = F.col("lead_id").isNotNull()
    is_interaction = F.col("received_at").isNotNull()
    previous_tick = batch.recall("clock").get("now")
    lead_partitions, interaction_partitions, now = events.agg(
        F.collect_set(F.when(is_lead, F.col("part"))),
        F.collect_set(F.when(is_interaction, F.col("part"))),
        F.greatest(F.max("tick"), F.lit(previous_tick).cast("bigint")),
    ).first()
    batch.draft.write_json("clock", {"now": now})

    new_bounds = _aggregate_interaction_bounds(events.filter(is_interaction), buckets)
    stored_bounds = batch.read(INTERACTION_BOUNDS, interaction_partitions).join(
        new_bounds, list(INTERACTION_BOUNDS.keys), "left_semi"
    )
    updated_bounds = batch.draft.materialize(
        _merge_interaction_bounds(new_bounds, stored_bounds)
    )
    nearby_bounds = batch.read(
        INTERACTION_BOUNDS, {p + offset for p in lead_partitions for offset in (0, 1)}
    )

    affected_partitions = {
        p - offset for p in interaction_partitions for offset in (0, 1)
    }
    max_due_partition = (now - buckets.grace) // buckets.part_length
    due_partitions = {p for p in batch.parts(PENDING_ALERTS) if p <= max_due_partition}
    if previous_tick is not None:
        due_partitions = {
            p
            for p in due_partitions
            if p >= (previous_tick - buckets.grace) // buckets.part_length
        }
    leads_by_status = {
        "new": events.filter(is_lead),
        "waiting": batch.read(PENDING_ALERTS, affected_partitions | due_partitions),
        "raised": batch.read(ALERTS, affected_partitions),
    }
    columns = ALERTS.struct.names[:-1]
    leads = union_all(
        df.select(*columns, F.lit(status).alias("was"))
        for status, df in leads_by_status.items()
    )
    flagged = batch.draft.materialize(
        _flag_answered_leads(
            leads, _merge_interaction_bounds(nearby_bounds, updated_bounds), buckets
        )
    )

    previous_status = F.col("was")
    is_answered = F.col("is_withdrawn")
    is_due = F.unix_micros("due_at") <= now
    is_pending = ~is_answered & ~is_due
    pending_changes = flagged.filter(
        F.when(previous_status == "new", is_pending).when(
            previous_status == "waiting", ~is_pending
        )
    )
    return {
        ALERTS: flagged.filter(
            F.when(previous_status == "raised", is_answered).otherwise(
                is_due & ~is_answered
            )
        ),
        PENDING_ALERTS: pending_changes.withColumn("is_withdrawn", ~is_pending),
        INTERACTION_BOUNDS: updated_bounds,
    }


def _aggregate_interaction_bounds(
    interactions: DataFrame, buckets: _TimeBuckets
) -> DataFrame:
    bucket = buckets.slot("received_at").alias("slot")
    return interactions.groupBy("contact_id", bucket, "part").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )


def _merge_interaction_bounds(bounds: DataFrame, other_bounds: DataFrame) -> DataFrame:
    return (
        bounds.unionByName(other_bounds)
        .groupBy(*INTERACTION_BOUNDS.keys, "part")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    )


def _flag_answered_leads(
    leads: DataFrame, bounds: DataFrame, buckets: _TimeBuckets
) -> DataFrame:
    """Add ``is_withdrawn``, true if an interaction falls within the lead's grace period."""
    same_bucket = bounds.select(*INTERACTION_BOUNDS.keys, "last_at")
    next_bucket = bounds.withColumn("slot", F.col("slot") - 1).select(
        *INTERACTION_BOUNDS.keys, "first_at"
    )
    bucketed_leads = leads.withColumn("slot", buckets.slot("created_at"))
    join_keys = [salted_key(leads, "contact_id", spread_by="lead_id"), "slot"]
    is_answered = (F.col("last_at") >= F.col("created_at")) | (
        F.col("first_at") <= F.col("due_at")
    )
    return (
        lookup(
            lookup(bucketed_leads, same_bucket, join_keys, "left"),
            next_bucket,
            join_keys,
            "left",
        )
        .withColumn("is_withdrawn", F.coalesce(is_answered, F.lit(False)))
        .select(*leads.columns, "is_withdrawn")
    )
