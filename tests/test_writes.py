from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.schema import (
    ALL_TABLES,
    CONTACTS,
    CUSTOMERS,
    INTERACTIONS,
    LEADS,
    ORDERS,
    TEXT,
    Field,
)
from kithbook.sources.publishing import OutputConflict, read_output
from kithbook.sources.tables import SchemaMismatch, read_table
from kithbook.writes import (
    contacts,
    customers,
    interactions,
    layout,
    leads,
    orders,
    sql,
)
from kithbook.writes.migrations import add_column_backfill
from kithbook.writes.rows import WriteRefused, insert_rows
from tests.support import at, collect_row_counts, collect_rows, settings

STATED_IN_SQL = {
    contacts.upsert_contacts: sql.UPSERTED_CONTACTS,
    contacts.insert_contacts: sql.INSERTED_CONTACTS,
    interactions.append_interactions: sql.APPENDED_INTERACTIONS,
    leads.insert_leads_by_email: sql.INSERTED_LEADS,
    leads.update_lead_stage: sql.UPDATED_LEADS,
    customers.promote_won_leads: sql.PROMOTED_CUSTOMERS,
    orders.insert_orders_by_email: sql.INSERTED_ORDERS,
    orders.update_order_status: sql.UPDATED_ORDERS,
    layout.cluster_by_key: sql.ROWS_PER_KEY,
}


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_matches_sql(comparisons, query):
    comparisons[query].result()


def _read_rejection_reasons(spark, output, write, output_name="quarantine"):
    rejected_df = read_output(spark, f"{output}/{write.__name__}", output_name)
    return dict(collect_rows(rejected_df, rejected_df.columns[0], "reasons"))


@pytest.mark.parametrize(
    ("write", "load"),
    [
        (contacts.insert_contacts, contacts.CONTACT_LOAD),
        (interactions.append_interactions, interactions.INTERACTION_LOAD),
        (leads.insert_leads_by_email, leads.LEAD_LOAD),
        (orders.insert_orders_by_email, orders.ORDER_LOAD),
    ],
)
def test_load_accounts_for_every_row_and_is_idempotent(
    spark, awkward, output, write, load
):
    inserted_df = write(spark, awkward, output)
    output_dir = f"{output}/{load.name}"
    existing_counts = collect_row_counts(read_table(spark, awkward, load.table))
    assert collect_row_counts(
        read_table(spark, output_dir, load.table)
    ) == existing_counts + collect_row_counts(inserted_df, *load.table.columns)
    feed_counts = collect_row_counts(
        read_table(spark, awkward, load.feed).distinct(), load.feed.key
    )
    rejected_counts = collect_row_counts(
        read_output(spark, output_dir, "quarantine"), load.feed.key
    )
    assert (
        collect_row_counts(inserted_df, load.feed.key) + rejected_counts == feed_counts
    )
    assert write(spark, [awkward, output_dir]).isEmpty()


@pytest.mark.parametrize(
    ("write", "table"),
    [
        (contacts.upsert_contacts, CONTACTS),
        (leads.update_lead_stage, LEADS),
        (customers.promote_won_leads, CUSTOMERS),
        (orders.update_order_status, ORDERS),
    ],
)
def test_write_is_idempotent(spark, awkward, output, write, table):
    first_run_df = write(spark, awkward, output)
    without_ledger = {t.name: read_table(spark, awkward, t) for t in ALL_TABLES}
    replayed_df = write(spark, without_ledger | {table.name: first_run_df})
    next_day_df = write(
        spark, [awkward, f"{output}/{write.__name__}"], clock=at("2025-01-02")
    )
    for rerun_df in (replayed_df, next_day_df):
        assert collect_row_counts(rerun_df, *table.columns) == collect_row_counts(
            first_run_df, *table.columns
        )


def test_upsert_preserves_names_and_overwrites_details_even_with_null(
    spark, tables, output
):
    existing = {
        "id": 5,
        "name": "Old",
        "email": "a@x",
        "phone": "1",
        "created_at": "2022-01-01",
    }
    source = tables(
        contacts=[existing],
        contact_imports=[
            {"batch_id": 2, "name": "Late", "email": "A@x", "company": "Second"},
            {"batch_id": 1, "name": "Early", "email": "A@x", "company": "First"},
            {"batch_id": 1, "name": "New", "email": "a@x", "company": "Acme"},
            {"batch_id": 3, "email": "b@x"},
            {"batch_id": 3, "email": "b@x"},
            {"batch_id": 4, "email": "c@x"},
            {"batch_id": 4, "name": None, "email": None},
        ],
    )
    clock = at("2025-03-04T05:06")
    assert sorted(
        collect_rows(contacts.upsert_contacts(spark, source, output, clock))
    ) == [
        (5, "Old", "a@x", "Acme", None, at("2022-01-01"), clock),
        (6, "Early", "A@x", "Second", None, clock, clock),
    ]
    assert _read_rejection_reasons(spark, output, contacts.upsert_contacts) == {
        4: "repeated_email",
        5: "repeated_email",
        6: "batch_refused",
        7: "missing_name,missing_email",
    }


def test_rejected_batch_does_not_reserve_emails(spark, tables, output):
    batches = {1: "ab", 2: "bc", 3: "c", 4: "sd", 5: "d"}
    lines = [
        {"batch_id": n, "email": email}
        for n, emails in batches.items()
        for email in emails
    ]
    source = tables(contacts=[{"email": "s"}], contact_imports=lines)
    inserted_df = contacts.insert_contacts(spark, source, output)
    assert sorted(collect_rows(inserted_df, "id", "line_id")) == [
        (2, 1),
        (3, 2),
        (4, 5),
        (5, 8),
    ]
    assert _read_rejection_reasons(spark, output, contacts.insert_contacts) == {
        3: "conflicts_with_earlier_batch",
        4: "conflicts_with_earlier_batch",
        6: "email_taken",
        7: "batch_refused",
    }


def test_new_contact_id_skips_orphaned_foreign_keys(spark, tables):
    orphans = [{"contact_id": 2}, {"contact_id": 2**63 - 1}]
    source = tables(
        contacts=[{}], interactions=orphans, contact_imports=[{"email": "new@x"}]
    )
    assert collect_rows(contacts.insert_contacts(spark, source), "id") == [(3,)]


def test_missing_timestamp_defaults_to_clock_and_explicit_null_is_preserved(
    spark, tables, output
):
    # Synthetic payloads; the last three are intentionally invalid.
    payloads = [
        '{"notes": "caf\\u00e9"}',
        '{"received_at": null}',
        '{"received_at": "2024-11-18T03:57:56.5+05:30"}',
        '{"channel": "Fax", "received_at": "2024-02-30T00:00:00Z"}',
        '{"notes": "cut o',
        None,
    ]
    source = tables(
        contacts=[{}], interaction_feed=[{"payload": text} for text in payloads]
    )
    inserted_df = interactions.append_interactions(spark, source, output)
    assert sorted(collect_rows(inserted_df, "id", "notes", "received_at")) == [
        (1, "café", DEFAULT_CLOCK),
        (2, None, None),
        (3, None, at("2024-11-17T22:27:56.5")),
    ]
    reasons = _read_rejection_reasons(spark, output, interactions.append_interactions)
    assert reasons == {4: "bad_channel,bad_time", 5: "bad_payload", 6: "bad_payload"}


def test_rejected_leads_and_orders_include_reasons(spark, tables, output):
    source = tables(
        contacts=[{"email": "buyer"}, {"email": "visitor"}],
        customers=[{}],
        lead_imports=[
            {"email": "nobody"},
            {"email": "buyer", "lead_score": None, "stage": "won"},
        ],
        order_imports=[
            {"email": "visitor"},
            {"email": "buyer", "amount": "1,5", "status": "Due"},
        ],
    )
    leads.insert_leads_by_email(spark, source, output)
    orders.insert_orders_by_email(spark, source, output)
    assert _read_rejection_reasons(spark, output, leads.insert_leads_by_email) == {
        1: "unknown_email",
        2: "missing_lead_score,bad_stage",
    }
    assert _read_rejection_reasons(spark, output, orders.insert_orders_by_email) == {
        1: "not_a_customer",
        2: "bad_status,bad_amount",
    }


def test_stage_update_timestamps_all_matched_leads_and_skips_invalid_stage(
    spark, tables, output
):
    source = tables(
        leads=[{"stage": "Won"}, {"stage": "New"}, {"contact_id": 2}],
        stage_moves=[{"stage": "Lost"}, {"stage": "Won"}, {"stage": "Asleep"}],
    )
    updated_df = leads.update_lead_stage(spark, source, output)
    assert sorted(collect_rows(updated_df, "id", "stage", "updated_at")) == [
        (1, "Won", DEFAULT_CLOCK),
        (2, "Won", DEFAULT_CLOCK),
        (3, "New", None),
    ]
    assert _read_rejection_reasons(spark, output, leads.update_lead_stage) == {
        3: "bad_stage"
    }


@pytest.fixture
def conflicting_wins(tables):
    won_leads = [
        {"contact_id": contact_id, "stage": "Won"} for contact_id in (1, 2, 2, 9)
    ]
    return tables(contacts=[{}, {}], customers=[{}], leads=won_leads)


def test_promotion_reports_skipped_leads(spark, conflicting_wins, output):
    promoted_df = customers.promote_won_leads(spark, conflicting_wins, output).filter(
        "is_new"
    )
    assert collect_rows(promoted_df) == [
        (2, 2, date(2025, 1, 1), "Active", DEFAULT_CLOCK, True)
    ]
    assert _read_rejection_reasons(
        spark, output, customers.promote_won_leads, "skipped"
    ) == {
        1: "already_a_customer",
        3: "second_won_lead",
        4: "unknown_contact",
    }


def test_strict_promotion_is_atomic(spark, conflicting_wins, tables, output):
    with pytest.raises(WriteRefused) as exc_info:
        customers.promote_won_leads(spark, conflicting_wins, output, strict=True)
    assert exc_info.value.violations.count() == 3
    assert not Path(output).exists()
    valid_source = tables(contacts=[{}], leads=[{"stage": "Won"}])
    assert (
        customers.promote_won_leads(spark, valid_source, output, strict=True).count()
        == 1
    )


def test_insert_assigns_ids_and_defaults_but_preserves_explicit_nulls(spark, tables):
    source = tables(contacts=[{}], leads=[{"id": 40}])
    input_df = spark.createDataFrame(
        [(1, "Hot", None), (1, "Cold", None)],
        "contact_id bigint, lead_score string, created_at timestamp",
    )
    assert sorted(collect_rows(insert_rows(source, LEADS, input_df, ["lead_score"])))[
        1:
    ] == [
        (41, 1, "Cold", "New", None, None, DEFAULT_CLOCK),
        (42, 1, "Hot", "New", None, None, DEFAULT_CLOCK),
    ]


def test_insert_with_invalid_rows_is_rejected_and_reports_all_violations(spark, tables):
    source = tables(contacts=[{}, {}, {}], customers=[{}])
    input_df = spark.createDataFrame(
        [(None, "Active"), (1, "Active"), (2, "Gone"), (3, "Active"), (9, "Active")],
        "contact_id bigint, status string",
    )
    with pytest.raises(WriteRefused) as exc_info:
        insert_rows(source, CUSTOMERS, input_df, ["contact_id"])
    assert set(collect_rows(exc_info.value.violations, "rule", "value")) == {
        ("missing_contact_id", None),
        ("repeated_contact_id", "1"),
        ("bad_status", "Gone"),
        ("unknown_contact_id", "9"),
    }


def test_add_column_backfills_default_and_rejects_existing_column(
    spark, awkward, output
):
    mood_field = Field("mood", TEXT, required=True, default="Calm")
    migrated_df = add_column_backfill(
        spark, awkward, output, table=INTERACTIONS, field=mood_field
    )
    existing_rows = collect_rows(read_table(spark, awkward, INTERACTIONS))
    assert set(collect_rows(migrated_df)) == {(*row, "Calm") for row in existing_rows}
    with pytest.raises(SchemaMismatch, match="updated_at exists already"):
        add_column_backfill(spark, awkward)


@pytest.mark.parametrize(
    ("write", "table"),
    [
        (contacts.upsert_contacts, CONTACTS),
        (leads.insert_leads_by_email, LEADS),
        (customers.promote_won_leads, CUSTOMERS),
        (orders.update_order_status, ORDERS),
        (layout.cluster_by_key, INTERACTIONS),
    ],
)
def test_write_preserves_added_column_and_applies_default(
    spark, awkward, output, write, table
):
    mood_field = Field("mood", TEXT, default="Calm")
    migrated_df = add_column_backfill(
        spark, awkward, output, table=table, field=mood_field
    )
    write(spark, [awkward, f"{output}/add_column_backfill"], output)
    written_df = read_output(spark, f"{output}/{write.__name__}", table.name)
    assert collect_row_counts(written_df, "id", "mood") >= collect_row_counts(
        migrated_df, "id", "mood"
    )
    assert set(collect_rows(written_df, "mood")) == {("Calm",)}


def test_clustering_preserves_rows_and_range_partitions_files_by_key(
    spark, sample, output
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        layout.cluster_by_key(spark, sample, output)
    output_dir = f"{output}/cluster_by_key"
    for table in layout.CLUSTER_KEYS:
        assert collect_row_counts(
            read_table(spark, output_dir, table)
        ) == collect_row_counts(read_table(spark, sample, table))
    files = sorted(Path(output_dir, "customer_orders.parquet").glob("*.parquet"))
    key_stats = [
        pq.read_metadata(path).row_group(0).column(1).statistics for path in files
    ]
    assert len(key_stats) == 8
    assert all(prev.max <= curr.min for prev, curr in pairwise(key_stats))


def test_clustering_rejects_output_path_overlapping_input(spark, awkward):
    for output in (awkward, f"file://{awkward}/", f"{awkward}/leads.parquet"):
        with pytest.raises(OutputConflict):
            layout.cluster_by_key(spark, awkward, output)
