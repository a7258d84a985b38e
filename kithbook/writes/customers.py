"""Converting contacts with a Won lead into customers, at most once per contact."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.concurrency import run_concurrently
from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.operators.joins import lookup
from kithbook.operators.skew import salted_key
from kithbook.reports.summaries import customer_contacts
from kithbook.schema import CONTACTS, CUSTOMERS, LEADS
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import (
    Source,
    read_with_stored_schema,
    read_table,
    read_tables,
)
from kithbook.sources.workspace import ScratchSpace, materialize
from kithbook.writes.amendments import SchemaChanges
from kithbook.writes.ledger import PreparedWrite
from kithbook.writes.loading import ADDED
from kithbook.writes.rows import (
    as_new_rows,
    assign_ids,
    highest_id,
    raise_on_violations,
)
from kithbook.writes.verdicts import Validator, accepted, judge, refused

_INPUT_TABLES = (CONTACTS, LEADS, CUSTOMERS)


def validate_won_leads(
    contacts: DataFrame,
    leads: DataFrame,
    customers: DataFrame,
    validator: Validator = judge,
) -> DataFrame:
    """Return each Won lead with the reasons, if any, why it cannot create a new customer."""
    won_leads = leads.filter(F.col("stage") == "Won").select(
        F.col("id").alias("lead_id"), "contact_id"
    )
    known_contacts = contacts.select(
        F.col("id").alias("contact_id"), F.lit(True).alias("is_known")
    )
    contact_status = (
        won_leads.groupBy("contact_id")
        .agg(F.min("lead_id").alias("first_win"))
        .join(known_contacts, "contact_id", "left")
        .join(customer_contacts(customers), "contact_id", "left")
    )
    checks = {
        "unknown_contact": F.col("is_known").isNull(),
        "already_a_customer": F.col("customer_id").isNotNull(),
        "second_won_lead": F.col("lead_id") > F.col("first_win"),
    }
    enriched = lookup(
        won_leads,
        contact_status,
        salted_key(won_leads, "contact_id", spread_by="lead_id"),
    )
    return validator(enriched, checks).select(*won_leads.columns, "reasons")


def prepare_promotion(
    spark: SparkSession, source: Source, clock: datetime, scratch: ScratchSpace
) -> PreparedWrite:
    """Prepare the write, returning the unchanged customers and the ``added`` ones separately."""
    stored = read_with_stored_schema(spark, source, CUSTOMERS)
    schema_changes = SchemaChanges.of(stored)
    to_customer_rows = partial(
        as_new_rows, table=schema_changes.widen(CUSTOMERS), clock=clock
    )
    tables = read_tables(spark, source, *_INPUT_TABLES)
    lazy_validated = validate_won_leads(
        *tables, schema_changes.judge_as(to_customer_rows)
    )
    validated, id_offset = run_concurrently(
        spark,
        [
            lambda: scratch.materialize(lazy_validated),
            lambda: highest_id(spark, source, CUSTOMERS),
        ],
    )
    added = assign_ids(
        to_customer_rows(accepted(validated).select("contact_id")),
        ["contact_id"],
        id_offset,
    )
    return PreparedWrite(
        validated, {CUSTOMERS.name: stored, ADDED: added, "skipped": refused(validated)}
    )


def promote_won_leads(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    strict: bool = False,
) -> DataFrame:
    """Add a customer for each contact with a Won lead; return all customers with ``is_new``.

    Leads that cannot create a customer are published as ``skipped``, so the job is safe to rerun.
    With ``strict``, any such lead raises ``WriteRefused`` instead, and nothing is written.
    """

    def write_outputs(staging: Draft) -> None:
        tables = prepare_promotion(spark, source, clock, staging).tables
        if strict:
            raise_on_violations(materialize(tables["skipped"]), CUSTOMERS)
        stored = tables.pop(CUSTOMERS.name)
        added, _ = staging.write_all(tables)
        staging.write(
            CUSTOMERS.name, stored.unionByName(added, allowMissingColumns=True)
        )

    folder = run_step(
        spark,
        "promote_won_leads",
        source,
        output,
        _INPUT_TABLES,
        write_outputs,
        clock=clock,
        strict=strict,
    )
    first_new_id = read_output(spark, folder, ADDED).agg(F.min("id")).scalar()
    is_new = F.coalesce(F.col("id") >= first_new_id, F.lit(False))
    return read_table(spark, folder, CUSTOMERS).withColumn("is_new", is_new)
