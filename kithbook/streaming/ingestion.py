"""Streaming ingestion of feeds into the interaction log and the contacts table.

Redelivered rows are deduplicated by sequence number, using Spark's state store.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.times import DEFAULT_CLOCK, timestamp_literal
from kithbook.operators.joins import lookup
from kithbook.quality.rules import build_table_checks
from kithbook.schema import (
    CONTACT_IMPORTS,
    CONTACTS,
    ID,
    INTERACTION_FEED,
    INTERACTIONS,
)
from kithbook.sources.tables import Source, read_table
from kithbook.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    open_sink,
    read_stream,
    run_stream,
)
from kithbook.streaming.sink import Batch, StreamingTable
from kithbook.writes.contacts import collapse_upserts, build_new_contacts
from kithbook.writes.interactions import judge_messages, with_default_time
from kithbook.writes.rows import assign_ids, highest_id
from kithbook.writes.verdicts import QUARANTINE, accepted, judge, refused

APPENDED_INTERACTIONS = StreamingTable(
    "interactions", f"message_id bigint, {INTERACTIONS.ddl}"
)
REJECTED_MESSAGES = StreamingTable(
    QUARANTINE, f"{INTERACTION_FEED.ddl}, outcome string, reasons string"
)

# Each contact tracks the import lines that set its name and details (null for pre-existing values),
# so a late-arriving line overwrites only what it would have if processed in order.
LIVE_CONTACTS = StreamingTable(
    "contacts",
    f"{CONTACTS.ddl}, name_line bigint, details_line bigint",
    keys=("email",),
)
REJECTED_LINES = StreamingTable(QUARANTINE, f"{CONTACT_IMPORTS.ddl}, reasons string")


def stream_append_interactions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append each valid message exactly once, quarantine the rest, and return all outcomes.

    A message without a timestamp defaults to its arrival time.
    """
    input_tables = [INTERACTION_FEED, CONTACTS, INTERACTIONS]
    sink = open_sink(spark, "stream_append_interactions", source, output, input_tables)
    max_stored_id = highest_id(spark, source, INTERACTIONS)

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        contacts = read_table(spark, source, CONTACTS)
        validated = batch.draft.materialize(
            judge_messages(messages, contacts, has_repeats=False)
        )
        valid_messages = with_default_time(accepted(validated), F.col("arrived_at"))
        id_offset = batch.reserve_ids(valid_messages.count(), max_stored_id)
        first_reason = F.substring_index("reasons", ",", 1)
        batch.write(
            {
                APPENDED_INTERACTIONS: assign_ids(
                    valid_messages, ["message_id"], id_offset
                ),
                REJECTED_MESSAGES: refused(validated).withColumn(
                    "outcome", first_reason
                ),
            }
        )

    messages = read_stream(spark, source, INTERACTION_FEED, pace).dropDuplicates(
        ["message_id"]
    )
    run_stream(messages, sink, process_batch, pace)
    return (
        sink.read(APPENDED_INTERACTIONS)
        .withColumn("outcome", F.lit("accepted"))
        .unionByName(sink.read(REJECTED_MESSAGES), allowMissingColumns=True)
        .select("message_id", "contact_id", "outcome", "channel", "received_at")
    )


def stream_upsert_contacts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert each import line into a copy of the contacts table, and return that copy.

    The result is equivalent to applying the lines in ``line_id`` order. Assigned ids never change.
    A long-running job timestamps rows with the micro-batch's processing time instead of ``clock``.
    """
    null_line_id = F.lit(None).cast(ID)
    stored = read_table(spark, source, CONTACTS).withColumns(
        {"name_line": null_line_id, "details_line": null_line_id}
    )
    sink = open_sink(
        spark, "stream_upsert_contacts", source, output, [CONTACT_IMPORTS, CONTACTS]
    )
    sink = replace(sink, initial={LIVE_CONTACTS: stored})
    max_stored_id = highest_id(spark, source, CONTACTS)

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        now = datetime.now(UTC) if pace.interval else clock
        validated = judge(lines, build_table_checks(CONTACT_IMPORTS))
        upserts = collapse_upserts(accepted(validated), "line_id")
        current = batch.read(LIVE_CONTACTS)
        joined = batch.draft.materialize(lookup(upserts, current, "email", "left"))
        unmatched = joined.filter(F.col("id").isNull()).select(upserts.columns)
        id_offset = batch.reserve_ids(unmatched.count(), max_stored_id)
        inserted = build_new_contacts(unmatched, id_offset, now).withColumnsRenamed(
            {"first_seen": "name_line", "last_seen": "details_line"}
        )
        updated = _apply_updates_in_line_order(
            joined.filter(F.col("id").isNotNull()), now
        )
        changes = inserted.unionByName(updated.select(inserted.columns))
        batch.write({LIVE_CONTACTS: changes, REJECTED_LINES: refused(validated)})

    lines = read_stream(spark, source, CONTACT_IMPORTS, pace).dropDuplicates(
        ["line_id"]
    )
    run_stream(lines, sink, process_batch, pace)
    return sink.read(LIVE_CONTACTS).select(CONTACTS.columns)


def _apply_updates_in_line_order(matched: DataFrame, clock: datetime) -> DataFrame:
    is_earlier = F.col("first_seen") < F.col("name_line")
    is_stale = F.col("last_seen") < F.col("details_line")
    return matched.withColumns(
        {
            "name": F.when(is_earlier, F.col("first_name")).otherwise(F.col("name")),
            "name_line": F.when(is_earlier, F.col("first_seen")).otherwise(
                F.col("name_line")
            ),
            "company": F.when(is_stale, F.col("company")).otherwise(
                F.col("new_company")
            ),
            "phone": F.when(is_stale, F.col("phone")).otherwise(F.col("new_phone")),
            "details_line": F.greatest("details_line", "last_seen"),
            "updated_at": timestamp_literal(clock),
        }
    )
