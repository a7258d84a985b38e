import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kithbook.plans import portal, sql, upkeep
from kithbook.quality.audit import Rule
from kithbook.quality.snapshots import apply_changes, diff_snapshots
from kithbook.schema import (
    CONTACTS,
    CUSTOMERS,
    LEADS,
    ORDERS,
    STORED_TABLES,
    TEXT,
    Field,
)
from kithbook.sources.publishing import read_output, resolve_published_source
from kithbook.sources.tables import (
    read_with_stored_schema,
    read_table,
    resolve_table_paths,
)
from kithbook.writes.contacts import upsert_contacts
from kithbook.writes.erasure import PLACEHOLDER, erase_contacts
from kithbook.writes.leads import LEAD_LOAD
from kithbook.writes.migrations import allow_values, migrate_table
from kithbook.writes.orders import insert_orders_by_email, update_order_status
from kithbook.writes.rows import WriteRefused, insert_rows
from kithbook.writes.sql import ERASURE_RECEIPTS
from tests.support import collect_row_counts, collect_rows, write_rows

STATED_IN_SQL = {
    upkeep.run_schema_migrations: sql.MIGRATED_ORDERS,
    upkeep.maintain_key_layout: sql.ROWS_PER_KEY_AFTER_LOADS,
    upkeep.retry_refused_batches: sql.RETRIED_BATCHES,
    portal.publish_portal_pages: sql.PORTAL_PAGES,
    erase_contacts: ERASURE_RECEIPTS,
}


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_matches_sql(comparisons, query):
    comparisons[query].result()


def _read_rejection_reasons(spark, output_dir):
    rejected_df = read_output(spark, output_dir, "quarantine")
    return dict(collect_rows(rejected_df, rejected_df.columns[0], "reasons"))


def test_subsequent_writes_enforce_accepted_migrations(spark, tables, tmp_path, output):
    source = tables(
        contacts=[{"email": "k"}],
        customers=[{}],
        customer_orders=[{"amount": "500.00"}, {}],
        order_imports=[
            {"email": "k", "status": "Void"},
            {"email": "k", "status": "Void", "amount": "500"},
            {"email": "k", "status": "Refunded"},
        ],
        order_updates=[
            {"order_id": 1, "status": "Void"},
            {"order_id": 2, "status": "Void"},
        ],
    )
    migrations = [
        Field("currency", TEXT, required=True, default="USD"),
        Rule("too_dear", "amount < 100", "amount"),
        allow_values("status", ["Paid", "Void"]),
        Rule("large_void", "status <> 'Void' OR amount < 100", "amount"),
    ]
    migration_log_df = migrate_table(spark, source, ORDERS, migrations, output)
    assert [row[2:] for row in sorted(collect_rows(migration_log_df))][:2] == [
        ("accepted", 0),
        ("refused", 1),
    ]
    violations_df = read_output(spark, f"{output}/migrate_customer_orders", "breaches")
    assert collect_rows(violations_df) == [(2, 1, "500.00")]

    for write_fn in (insert_orders_by_email, update_order_status):
        write_fn(spark, resolve_published_source(spark, source, output), output)
    source = resolve_published_source(spark, source, output)
    assert _read_rejection_reasons(spark, f"{output}/insert_orders_by_email") == {
        2: "large_void",
        3: "bad_status",
    }
    assert _read_rejection_reasons(spark, f"{output}/update_order_status") == {
        1: "large_void"
    }
    orders = collect_rows(
        read_with_stored_schema(spark, source, ORDERS), "id", "status", "currency"
    )
    assert sorted(orders) == [
        (1, "Paid", "USD"),
        (2, "Void", "USD"),
        (3, "Void", "USD"),
    ]

    null_string = F.lit(None).cast(TEXT)
    new_orders_df = read_table(spark, source, ORDERS).drop("id")
    with pytest.raises(WriteRefused, match="missing_currency"):
        insert_rows(
            source,
            ORDERS,
            new_orders_df.withColumn("currency", null_string),
            ["amount"],
        )
    rerun_log_df = migrate_table(
        spark, source, ORDERS, migrations, str(tmp_path / "again")
    )
    assert collect_row_counts(rerun_log_df, "outcome") == {
        ("already_applied",): 3,
        ("refused",): 1,
    }


def test_upsert_validates_merged_contact(spark, tables, output):
    source = tables(
        contacts=[{"name": "Boss", "email": "b", "phone": "1"}],
        contact_imports=[
            {"name": "Other", "email": "b"},
            {"name": "Other", "email": "n"},
        ],
    )
    rule = Rule("unreachable_boss", "name <> 'Boss' OR phone IS NOT NULL", "phone")
    migrate_table(spark, source, CONTACTS, [rule], output)
    assert (
        upsert_contacts(
            spark, resolve_published_source(spark, source, output), output
        ).count()
        == 2
    )
    assert _read_rejection_reasons(spark, f"{output}/upsert_contacts") == {
        1: "unreachable_boss"
    }


def test_loads_append_sorted_parts_and_compact_above_max_parts(
    spark, awkward, tmp_path
):
    source = awkward
    for day, expected_parts in [("first", 2), ("second", 1)]:
        output = str(tmp_path / day)
        upkeep.maintain_key_layout(
            spark, source, output, arrange_first=day == "first", max_parts=2
        )
        source = resolve_published_source(spark, source, output)
        assert len(resolve_table_paths(spark, source, LEADS)) == expected_parts
        for path in resolve_table_paths(spark, source, LEADS):
            keys = pq.read_table(path)["contact_id"].to_pylist()
            assert keys and keys == sorted(keys)
        assert (
            max(collect_row_counts(read_table(spark, source, LEADS), "id").values())
            == 1
        )


def test_repeated_retry_does_not_load_duplicates(spark, tables, tmp_path, output):
    source = tables(
        contact_imports=[{"email": "new"}],
        lead_imports=[{"email": "new", "stage": "Won"}, {"email": "stranger"}],
        order_imports=[{"email": "new"}],
    )
    retried_df = upkeep.retry_refused_batches(spark, source, output)
    assert sorted(collect_rows(retried_df)) == [
        ("lead_imports", 1, 1, 1, 0, True),
        ("lead_imports", 2, 1, 1, 1, False),
        ("order_imports", 1, 1, 1, 0, True),
    ]
    source = resolve_published_source(spark, source, output)
    retry_output = str(tmp_path / "again")
    upkeep.retry_quarantine(
        spark, source, LEAD_LOAD, f"{output}/{LEAD_LOAD.name}", retry_output
    )
    assert (
        read_table(
            spark, resolve_published_source(spark, source, retry_output), LEADS
        ).count()
        == 1
    )
    assert _read_rejection_reasons(spark, f"{retry_output}/retry_lead_imports") == {
        2: "unknown_email"
    }


def test_erasures_share_one_placeholder_and_ids_are_not_reused(spark, tables, tmp_path):
    source = input_dir = tables(
        contacts=[{"email": "a"}, {"email": "b"}, {"email": "c"}],
        customers=[{}, {"contact_id": 2}],
        customer_orders=[{}, {"customer_id": 2}],
        leads=[{"id": 7}],
    )
    for day, emails in [
        ("first", [" A"]),
        ("second", ["a", "b", PLACEHOLDER["email"]]),
    ]:
        requests = [{"email": email} for email in emails]
        write_rows(
            f"{input_dir}/erasure_requests.parquet", "erasure_requests", requests
        )
        erase_contacts(spark, source, str(tmp_path / day))
        source = resolve_published_source(spark, source, str(tmp_path / day))
    contacts = collect_rows(read_table(spark, source, CONTACTS), "id", "email")
    assert sorted(contacts) == [(3, "c"), (4, PLACEHOLDER["email"])]
    assert collect_rows(read_table(spark, source, CUSTOMERS), "id", "contact_id") == [
        (3, 4)
    ]
    assert collect_rows(read_table(spark, source, ORDERS), "customer_id") == [
        (3,),
        (3,),
    ]
    new_lead_df = spark.createDataFrame(
        [(3, "Hot")], "contact_id bigint, lead_score string"
    )
    assert collect_rows(
        insert_rows(source, LEADS, new_lead_df, ["contact_id"]), "id"
    ) == [(8,)]


def test_portal_documents_round_trip_with_file_pruning(spark, awkward, output):
    portal.publish_portal_pages(spark, awkward, output, page_size=3, pages_per_file=20)
    portal_dir = f"{output}/publish_portal_pages"
    files = list(Path(portal_dir, "pages").glob("*.json"))
    lines = [line for file in files for line in file.read_bytes().splitlines()]
    documents = [json.loads(line, parse_float=Decimal) for line in lines]
    assert all("pending_total" in document for document in documents)
    customers_by_order_count = sorted(
        (d["order_count"], d["customer_id"]) for d in documents if d["orders"]
    )
    (_, smallest_customer_id), (_, largest_customer_id) = (
        customers_by_order_count[0],
        customers_by_order_count[-1],
    )
    assert (
        len(portal.fetch_pages(spark, portal_dir, smallest_customer_id).inputFiles())
        <= 2
        < len(files)
    )
    expected_df = read_table(spark, awkward, ORDERS).filter(
        F.col("customer_id") == largest_customer_id
    )
    actual_df = portal.fetch_pages(spark, portal_dir, largest_customer_id).select(
        F.inline("orders")
    )
    assert collect_row_counts(actual_df) == collect_row_counts(
        expected_df, *actual_df.columns
    )


def test_snapshot_diff_reports_changes_that_reproduce_new_snapshot(
    spark, tables, output
):
    timestamp_field = {"created_at": "2024-01-01T00:00:00.000001"}
    old_snapshot = tables(contacts=[{}, {}, {"company": "", **timestamp_field}])
    new_snapshot = tables(
        contacts=[{}, {"id": 9}, {"phone": "", "created_at": "2024-01-01"}], leads=[{}]
    )
    assert sorted(
        collect_rows(diff_snapshots(spark, old_snapshot, new_snapshot, output))
    ) == [
        ("contacts", 2, "delete", None),
        ("contacts", 3, "update", "company,created_at,phone"),
        ("contacts", 9, "insert", None),
        ("leads", 1, "insert", None),
    ]
    for table in STORED_TABLES:
        changes_df = read_output(
            spark, f"{output}/diff_snapshots", f"changes_to_{table.name}"
        )
        updated_df = apply_changes(read_table(spark, old_snapshot, table), changes_df)
        assert collect_row_counts(updated_df) == collect_row_counts(
            read_table(spark, new_snapshot, table)
        )
