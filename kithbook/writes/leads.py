"""Load new leads and update lead stages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.operators.joins import lookup
from kithbook.quality.rules import build_table_checks
from kithbook.reports.summaries import contact_details
from kithbook.schema import CONTACTS, LEAD_IMPORTS, LEADS, STAGE_MOVES
from kithbook.sources.tables import Source
from kithbook.writes.loading import Load, run_load
from kithbook.writes.rows import default_where_null
from kithbook.writes.updating import UpdateSpec, run_update
from kithbook.writes.verdicts import (
    Validator,
    salt_feed_key,
    judge,
    enforce_atomic_batches,
)


def judge_lead_imports(
    lines: DataFrame, contacts: DataFrame, judge: Validator = judge
) -> DataFrame:
    """Resolve each email to its ``contact_id`` and reject any batch with an invalid line."""
    contact_lookup = contact_details(contacts).select("email", "contact_id")
    resolved_df = lookup(lines, contact_lookup, salt_feed_key(lines, "email"), "left")
    is_unknown_email = F.col("email").isNotNull() & F.col("contact_id").isNull()
    checks = {**build_table_checks(LEAD_IMPORTS), "unknown_email": is_unknown_email}
    return enforce_atomic_batches(judge(resolved_df, checks), lines)


LEAD_LOAD = Load(
    name="insert_leads_by_email",
    feed=LEAD_IMPORTS,
    table=LEADS,
    lookups=(CONTACTS,),
    order=("line_id",),
    judge=judge_lead_imports,
    convert=lambda lines, clock: default_where_null(lines, LEADS.field("stage"), clock),
)


def insert_leads_by_email(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    cluster: bool = False,
) -> DataFrame:
    """Append valid lead import batches and return the inserted leads.

    Set ``cluster`` to cluster the output table by contact, at the cost of a sort.
    """
    return run_load(spark, LEAD_LOAD, source, output, clock, cluster)


STAGE_UPDATE = UpdateSpec(
    name="update_lead_stage",
    feed=STAGE_MOVES,
    table=LEADS,
    column="stage",
    target="contact_id",
    key="contact_id",
)


def update_lead_stage(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    cluster: bool = False,
) -> DataFrame:
    """Apply each contact's latest valid stage change to all its leads and return the updated table.

    Set ``cluster`` to cluster the output table by contact, at the cost of a sort.
    """
    return run_update(spark, STAGE_UPDATE, source, output, clock, cluster)
