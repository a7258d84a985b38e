"""The contact, lead, order and analysis jobs, and the full run that combines them.

Each takes an input folder and an output folder. Tables are written to ``output/<write>/`` and
reports to ``output/reports/<report>/``. To resume an interrupted job, rerun it with the same
arguments.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.operators.joins import count_rows_per_table
from kithbook.plans.plan import Plan, Write, run_plan
from kithbook.reports import activity, customers, leads, orders, overview
from kithbook.reports.summaries import (
    ACTIVITY,
    LEAD_ACTIVITY,
    ACTIVITY_BY_NAME,
    NAMED_CUSTOMERS,
    SPENDING,
)
from kithbook.schema import (
    CONTACTS,
    CUSTOMERS,
    INTERACTIONS,
    LEADS,
    ORDERS,
    STORED_TABLES,
)
from kithbook.sources.tables import Source
from kithbook.writes.contacts import upsert_contacts
from kithbook.writes.customers import promote_won_leads
from kithbook.writes.interactions import append_interactions
from kithbook.writes.leads import LEAD_LOAD, update_lead_stage
from kithbook.writes.loading import Load, run_load
from kithbook.writes.orders import (
    ORDER_LOAD,
    insert_orders_by_email,
    update_order_status,
)


def _make_append_only_write(load_spec: Load) -> Write:
    """Build a load step that skips copying its table, since the next write rewrites it anyway."""
    return lambda spark, source, *args: run_load(
        spark, load_spec, source, *args, copy=False
    )


CONTACT_PLAN = Plan(
    writes={
        "upsert_contacts": upsert_contacts,
        "append_interactions": partial(append_interactions, cluster=True),
    },
    reports=(
        activity.recent_activity,
        activity.interactions_per_contact,
        activity.silent_contact_names,
    ),
    reported_tables=(CONTACTS, INTERACTIONS),
    summaries=[[ACTIVITY], [ACTIVITY_BY_NAME]],
    # Safe to run concurrently: messages reference contacts by id, and a new contact is never
    # assigned an id that a message references.
    aside=["append_interactions"],
)

LEAD_PLAN = Plan(
    writes={
        "insert_leads_by_email": _make_append_only_write(LEAD_LOAD),
        "update_lead_stage": partial(update_lead_stage, cluster=True),
    },
    reports=(
        leads.hot_leads,
        leads.lead_overview,
        leads.neglected_leads,
        leads.recently_touched_leads,
    ),
    reported_tables=(CONTACTS, INTERACTIONS, LEADS),
    summaries=[[ACTIVITY], [LEAD_ACTIVITY]],
)

ORDER_PLAN = Plan(
    writes={
        "promote_won_leads": promote_won_leads,
        "insert_orders_by_email": partial(insert_orders_by_email, cluster=True),
    },
    reports=(
        orders.order_history,
        customers.customer_summary,
        orders.latest_order_per_customer,
        orders.above_average_orders,
        orders.order_vs_average,
        customers.big_spenders,
    ),
    reported_tables=(CONTACTS, CUSTOMERS, ORDERS),
    summaries=[[SPENDING, NAMED_CUSTOMERS]],
)

ANALYSIS_PLAN = Plan(
    writes={},
    reports=(
        overview.contact_360,
        orders.above_average_orders,
        activity.contacts_with_interactions,
        activity.contacts_without_interactions,
        customers.orders_per_customer,
        customers.high_average_customers,
        leads.lead_interaction_counts,
        customers.customer_tiers,
    ),
    reported_tables=STORED_TABLES,
    summaries=[[SPENDING], [overview.DENORMALIZED_CONTACTS], [overview.PROFILES]],
)

FULL_RUN_PLAN = Plan(
    writes={
        **CONTACT_PLAN.writes,
        **LEAD_PLAN.writes,
        "promote_won_leads": promote_won_leads,
        "insert_orders_by_email": _make_append_only_write(ORDER_LOAD),
        "update_order_status": partial(update_order_status, cluster=True),
    },
    reports=tuple(
        dict.fromkeys(
            report
            for plan in (ANALYSIS_PLAN, CONTACT_PLAN, LEAD_PLAN, ORDER_PLAN)
            for report in plan.reports
        )
    ),
    reported_tables=STORED_TABLES,
    summaries=ANALYSIS_PLAN.summaries,
    aside=CONTACT_PLAN.aside,
)


def run_contact_book(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    copy_log: bool = True,
) -> DataFrame:
    """Upsert contacts, append interactions and publish the activity reports.

    Returns the published interaction counts per contact name. For ``copy_log`` see
    :func:`append_interactions`.
    """
    result = run_plan(
        spark, _with_log_option(CONTACT_PLAN, copy_log), source, output, clock
    )
    counts_df = result.report(activity.interactions_per_contact)
    return counts_df.orderBy(F.desc("interaction_count"), "name")


def run_lead_desk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Load leads, apply stage updates and publish the lead reports.

    Returns the published lead overview.
    """
    result = run_plan(spark, LEAD_PLAN, source, output, clock)
    return result.report(leads.lead_overview).orderBy("interaction_count", "name")


def run_order_desk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Promote Won leads, load orders, cluster them by customer and publish the spending reports.

    Returns the published customer summary.
    """
    return run_plan(spark, ORDER_PLAN, source, output, clock).report(
        customers.customer_summary
    )


def run_analysis_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Publish all eight analysis reports, or the one named by ``only``, and return row counts."""
    reports = [
        report for report in ANALYSIS_PLAN.reports if only in (None, report.__name__)
    ]
    if not reports:
        raise ValueError(
            f"{only} is not among {[report.__name__ for report in ANALYSIS_PLAN.reports]}"
        )
    result = run_plan(
        spark, replace(ANALYSIS_PLAN, reports=reports), source, output, DEFAULT_CLOCK
    )
    return count_rows_per_table(
        {report.__name__: result.report(report) for report in reports}, "report"
    )


def run_all_in_order(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    copy_log: bool = True,
) -> DataFrame:
    """Apply every feed in dependency order, then publish the reports of all four jobs.

    A single run can therefore import a contact, add a Won lead for it, promote it to a customer and
    load its orders. Returns each contact's final state, with one row per lead. For ``copy_log`` see
    :func:`append_interactions`.
    """
    result = run_plan(
        spark, _with_log_option(FULL_RUN_PLAN, copy_log), source, output, clock
    )
    return result.summary(overview.PROFILES).select(
        "email", "name", "lead_stage", "is_customer", "lifetime_value", "last_channel"
    )


def _with_log_option(plan: Plan, copy_log: bool) -> Plan:
    append_step = partial(plan.writes["append_interactions"], copy_log=copy_log)
    return replace(plan, writes=plan.writes | {"append_interactions": append_step})
