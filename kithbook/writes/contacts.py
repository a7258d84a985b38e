"""Loading contact imports, as upserts or as plain inserts. Emails are matched exactly."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.concurrency import run_concurrently
from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.operators.claims import find_losing_groups
from kithbook.operators.joins import flag_groups, flag_matches, lookup
from kithbook.quality.rules import build_table_checks
from kithbook.schema import CONTACT_IMPORTS, CONTACTS, Table
from kithbook.sources.publishing import Draft, run_step
from kithbook.sources.tables import Source, read_with_stored_schema, read_table
from kithbook.sources.workspace import ScratchSpace, materialize
from kithbook.writes.amendments import SchemaChanges
from kithbook.writes.ledger import Ledger, PreparedWrite
from kithbook.writes.loading import Load, run_load
from kithbook.writes.rows import as_new_rows, assign_ids, highest_id, update_rows
from kithbook.writes.verdicts import (
    Validator,
    accepted,
    salt_feed_key,
    judge,
    reject_batches,
    enforce_atomic_batches,
)


def validate_contact_imports(
    lines: DataFrame, existing_emails: DataFrame | None = None, judge: Validator = judge
) -> DataFrame:
    """Reject batches with a missing name or email, or with a duplicate email.

    If ``existing_emails`` is given, also reject batches that contain any of those emails.
    """
    checks = {
        **build_table_checks(CONTACT_IMPORTS),
        "repeated_email": F.col("is_repeated"),
    }
    flagged = lines
    if existing_emails is not None:
        flagged = flag_matches(
            lines, existing_emails, salt_feed_key(lines, "email"), "is_taken"
        )
        checks["email_taken"] = F.col("is_taken")
    flagged = flag_groups(
        flagged,
        salt_feed_key(lines, "batch_id"),
        "is_repeated",
        F.col("_first") < F.col("_last"),
        subkeys=["email"],
        _first=F.min("line_id"),
        _last=F.max("line_id"),
    )
    return enforce_atomic_batches(judge(flagged, checks), lines)


def collapse_upserts(lines: DataFrame, sequence_col: str) -> DataFrame:
    """Collapse upserts to one row per email, keeping the earliest name and the latest details."""
    return lines.groupBy("email").agg(
        F.min(sequence_col).alias("first_seen"),
        F.max(sequence_col).alias("last_seen"),
        F.min_by("name", sequence_col).alias("first_name"),
        F.max_by("company", sequence_col).alias("new_company"),
        F.max_by("phone", sequence_col).alias("new_phone"),
    )


def build_new_contacts(
    upserts: DataFrame, id_offset: int, clock: datetime, table: Table = CONTACTS
) -> DataFrame:
    """Build contacts from the collapsed upserts of new emails, with ids in first-seen order."""
    renamed = upserts.withColumnsRenamed(
        {"first_name": "name", "new_company": "company", "new_phone": "phone"}
    )
    return assign_ids(
        as_new_rows(renamed, table, clock), ["first_seen", "email"], id_offset
    )


def prepare_upserts(
    spark: SparkSession, source: Source, clock: datetime, scratch: ScratchSpace
) -> PreparedWrite:
    contacts = read_with_stored_schema(spark, source, CONTACTS)
    ledger = Ledger(spark, source, CONTACT_IMPORTS, scratch)
    schema_changes = SchemaChanges.of(contacts)
    table = schema_changes.widen(CONTACTS)
    validator = schema_changes.judge_as(
        lambda lines: _build_upsert_candidates(lines, contacts, table, clock)
    )
    validated = scratch.materialize(
        validate_contact_imports(ledger.pending, judge=validator)
    )
    upserts = collapse_upserts(accepted(validated), "batch_id")
    stored = contacts.select("email", "name", F.col("id").alias("key"))
    # Collapsed upserts are unique per email, so there is no skew and their partitioning is reusable.
    stored_with_sequence = lookup(stored, ledger.sequence, "key", "left")
    lazy_joined = lookup(upserts, stored_with_sequence, "email", "left", unique=True)
    joined, id_offset = run_concurrently(
        spark,
        [
            lambda: scratch.materialize(lazy_joined),
            lambda: highest_id(spark, source, CONTACTS),
        ],
    )

    # A late batch sets the name only if it would have created the contact had it arrived in order.
    is_earlier = F.col("first_seen") < F.col("made_by")
    is_stale = F.col("last_seen") < F.col("changed_by")
    matched = joined.dropna(subset="key")
    changes = matched.select(
        F.col("key").alias("id"),
        F.when(is_earlier, F.col("first_name"))
        .otherwise(F.col("name"))
        .alias("new_name"),
        "new_company",
        "new_phone",
        is_stale.alias("keep_company"),
        is_stale.alias("keep_phone"),
    )
    unmatched = joined.filter(F.col("key").isNull()).select(upserts.columns)
    inserted = build_new_contacts(unmatched, id_offset, clock, table)
    merged = update_rows(contacts, changes, "id", clock).unionByName(
        inserted.select(table.columns), allowMissingColumns=True
    )
    sequence_updates = matched.select(
        "key",
        F.when(is_earlier, F.col("first_seen"))
        .otherwise(F.col("made_by"))
        .alias("made_by"),
        F.greatest("last_seen", "changed_by").alias("changed_by"),
    ).union(inserted.select("id", "first_seen", "last_seen"))
    ledger_tables = ledger.advance(sequence_updates) | ledger.settle(validated)
    return PreparedWrite(validated, {CONTACTS.name: merged, **ledger_tables})


def _build_upsert_candidates(
    lines: DataFrame, contacts: DataFrame, table: Table, clock: datetime
) -> DataFrame:
    """Return the contact row that each line would produce, whether by insert or by update."""
    preserved_columns = [
        name for name in table.columns if name not in ("company", "phone", "updated_at")
    ]
    stored = contacts.select("email", F.struct(*preserved_columns).alias("_stored"))
    joined = lookup(
        as_new_rows(lines, table, clock), stored, salt_feed_key(lines, "email"), "left"
    )
    is_new = F.col("_stored").isNull()
    return joined.withColumns(
        {
            name: F.when(is_new, F.col(name)).otherwise(F.col("_stored")[name])
            for name in preserved_columns
        }
    )


def upsert_contacts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Upsert the imports into the contacts by email, in batch order, and return the new table.

    For an existing email, company and phone are overwritten, even with null. The name is preserved
    so that a bad import cannot overwrite it.
    """

    def write_outputs(staging: Draft) -> None:
        staging.write_all(prepare_upserts(spark, source, clock, staging).tables)

    input_tables = [CONTACTS, CONTACT_IMPORTS]
    folder = run_step(
        spark,
        "upsert_contacts",
        source,
        output,
        input_tables,
        write_outputs,
        clock=clock,
    )
    return read_table(spark, folder, CONTACTS)


def judge_contact_inserts(
    lines: DataFrame, contacts: DataFrame, judge: Validator = judge
) -> DataFrame:
    """Validate imports, also rejecting batches that reuse a stored or already inserted email."""
    validated = materialize(
        validate_contact_imports(lines, contacts.select("email"), judge)
    )
    conflicting_batches = find_losing_groups(accepted(validated), "batch_id", "email")
    batch_key = salt_feed_key(validated, "batch_id")
    return reject_batches(
        validated, conflicting_batches, "conflicts_with_earlier_batch", batch_key
    )


CONTACT_LOAD = Load(
    name="insert_contacts",
    feed=CONTACT_IMPORTS,
    table=CONTACTS,
    lookups=(CONTACTS,),
    order=("batch_id", "line_id"),
    judge=judge_contact_inserts,
)


def insert_contacts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Insert the import batches that contain only new emails, and return the added contacts."""
    return run_load(spark, CONTACT_LOAD, source, output, clock)
