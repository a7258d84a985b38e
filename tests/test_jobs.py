from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from kithbook.matching.merging import merge_duplicate_contacts
from kithbook.plans import jobs, sql
from kithbook.plans.plan import run_plan
from kithbook.reports import sql as report_sql
from kithbook.reports.customers import customer_tiers
from kithbook.schema import CONTACTS, INTERACTIONS, LEADS, ORDERS
from kithbook.sources import storage
from kithbook.sources.publishing import (
    OutputConflict,
    read_output,
    resolve_published_source,
)
from kithbook.sources.tables import read_table
from kithbook.writes.contacts import upsert_contacts
from kithbook.writes.leads import update_lead_stage
from kithbook.writes.orders import update_order_status
from kithbook.writes.preview import preview_feeds
from tests.support import (
    assert_matches_sql,
    at,
    file_contents,
    collect_rows,
    write_rows,
)

STATED_IN_SQL = {
    jobs.run_contact_book: sql.ACTIVITY_AFTER_CONTACT_PLAN,
    jobs.run_lead_desk: sql.OVERVIEW_AFTER_LEAD_PLAN,
    jobs.run_analysis_reports: sql.ANALYSIS_ROW_COUNTS,
    jobs.run_order_desk: sql.SUMMARY_AFTER_ORDER_PLAN,
    jobs.run_all_in_order: sql.PROFILES_AFTER_FULL_RUN,
}


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_matches_sql(comparisons, query):
    comparisons[query].result()


def _fail_before_publishing(monkeypatch, step_name):
    """Make a step fail on its final rename, after all its files have been written."""
    original_rename = storage.rename

    def failing_rename(spark, path, new_path):
        if new_path.endswith(f"/{step_name}"):
            raise OSError("stopped")
        original_rename(spark, path, new_path)

    monkeypatch.setattr(storage, "rename", failing_rename)


def _list_entry_names(directory):
    return {path.name for path in Path(directory).iterdir()}


def test_full_run_converts_new_contact_to_paying_customer(spark, tables, output):
    source = tables(
        contact_imports=[{"name": "Noor", "email": "n@x"}],
        lead_imports=[{"email": "n@x", "stage": "Won"}],
        order_imports=[{"email": "n@x", "amount": " 499.995 "}],
        # These rows reference IDs that do not exist yet and must not be linked to the new contact.
        interaction_feed=[{"contact_id": 1, "payload": '{"channel": "Email"}'}],
        stage_moves=[{"contact_id": 1, "stage": "Lost"}],
        customer_orders=[{"customer_id": 1}],
    )
    result_df = jobs.run_all_in_order(spark, source, output)
    assert collect_rows(result_df) == [("n@x", "Noor", "Won", True, 500, None)]
    tiers_df = customer_tiers(spark, resolve_published_source(spark, source, output))
    assert collect_rows(tiers_df) == [(2, 500, "Gold"), (1, 10, "Bronze")]


def test_failed_run_resumes_at_first_incomplete_step(
    spark, awkward, output, monkeypatch
):
    input_files = file_contents(awkward)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        _fail_before_publishing(patch, "insert_leads_by_email")
        jobs.run_all_in_order(spark, awkward, output)
    assert _list_entry_names(output) == {"upsert_contacts", "append_interactions"}
    published_files = file_contents(output)

    result_df = jobs.run_all_in_order(spark, awkward, output)
    assert_matches_sql(result_df, sql.PROFILES_AFTER_FULL_RUN, awkward)
    assert published_files.items() <= file_contents(output).items()
    assert len(_list_entry_names(f"{output}/reports")) == 20
    assert file_contents(awkward) == input_files


def test_report_publishing_is_atomic_and_idempotent(
    spark, awkward, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        _fail_before_publishing(patch, "contact_360")
        jobs.run_analysis_reports(spark, awkward, output)
    assert len(_list_entry_names(f"{output}/reports")) == 7

    counts_df = jobs.run_analysis_reports(spark, awkward, output)
    assert_matches_sql(counts_df, sql.ANALYSIS_ROW_COUNTS, awkward)
    report_df = spark.read.parquet(f"{output}/reports/contact_360")
    assert_matches_sql(report_df, report_sql.CONTACT_360, awkward)


def test_daily_runs_append_incrementally_with_optional_log_copy(
    spark, tables, tmp_path
):
    source = input_dir = tables(contacts=[{"name": "Kim"}], interactions=[{}])
    for day, copy_log in [(1, False), (2, False), (3, True)]:
        write_rows(
            f"{input_dir}/interaction_feed.parquet", "interaction_feed", [{}] * day
        )
        output = str(tmp_path / f"day-{day}")
        counts_df = jobs.run_contact_book(spark, source, output, copy_log=copy_log)
        assert collect_rows(counts_df) == [("Kim", 1 + day)]
        assert (
            "interactions.parquet" in _list_entry_names(f"{output}/append_interactions")
        ) == copy_log
        source = resolve_published_source(spark, source, output)
    interactions_df = read_table(spark, source, INTERACTIONS)
    assert sorted(collect_rows(interactions_df, "id")) == [(1,), (2,), (3,), (4,)]


def test_one_report_can_be_run_by_name(spark, tables, output):
    source = tables(customer_orders=[{}])
    counts_df = jobs.run_analysis_reports(spark, source, output, only="customer_tiers")
    assert collect_rows(counts_df) == [("customer_tiers", 1)]
    assert _list_entry_names(f"{output}/reports") == {"customer_tiers"}
    with pytest.raises(ValueError, match="is not among"):
        jobs.run_analysis_reports(spark, source, output, only="horoscope")


def test_changed_run_timestamp_or_input_raises_output_conflict(spark, tables, output):
    source = tables(contacts=[{"email": "a@x"}])
    jobs.run_lead_desk(spark, source, output)
    with pytest.raises(OutputConflict):
        jobs.run_lead_desk(spark, source, output, at("2025-06-01"))
    write_rows(f"{source}/lead_imports.parquet", "lead_imports", [{"email": "a@x"}])
    with pytest.raises(OutputConflict):
        jobs.run_lead_desk(spark, source, output)


def test_detects_input_change_with_same_file_size(spark, tables, output):
    source = tables(order_updates=[{"order_id": 1}])
    feed_path = Path(source, "order_updates.parquet")
    update_order_status(spark, source, output)
    original_size = feed_path.stat().st_size
    write_rows(feed_path, "order_updates", [{"order_id": 2}])
    assert feed_path.stat().st_size == original_size
    with pytest.raises(OutputConflict):
        update_order_status(spark, source, output)


def test_late_arriving_rows_match_in_order_processing(spark, tables, tmp_path):
    existing_contact = {"name": "Kept", "email": "k"}
    source = input_dir = tables(
        contacts=[existing_contact], leads=[{}], customer_orders=[{}]
    )
    for batch_id, stage, status in [
        (10, "Won", "Refunded"),
        (5, "New", "Paid"),
        (7, "Lost", "Paid"),
    ]:
        batch = {
            "batch_id": batch_id,
            "name": f"From {batch_id}",
            "phone": str(batch_id),
        }
        feeds = {
            "contact_imports": [
                {"line_id": 2 * batch_id + n, "email": email, **batch}
                for n, email in enumerate("kn")
            ],
            "stage_moves": [{"move_id": batch_id, "stage": stage}],
            "order_updates": [{"update_id": batch_id, "order_id": 1, "status": status}],
        }
        for name, rows in feeds.items():
            write_rows(f"{input_dir}/{name}.parquet", name, rows)
        output = str(tmp_path / str(batch_id))
        for write_step in (upsert_contacts, update_lead_stage, update_order_status):
            write_step(spark, source, output)
        source = resolve_published_source(spark, source, output)
    contacts = collect_rows(
        read_table(spark, source, CONTACTS), "email", "name", "phone"
    )
    assert sorted(contacts) == [("k", "Kept", "10"), ("n", "From 5", "10")]
    assert collect_rows(read_table(spark, source, LEADS), "stage") == [("Won",)]
    assert collect_rows(read_table(spark, source, ORDERS), "status") == [("Refunded",)]


def test_merged_contact_id_is_never_reused(spark, tables, tmp_path):
    source = tables(
        contacts=[{"email": "a"}, {"email": "A"}], contact_imports=[{"email": "new"}]
    )
    for day in ("first", "second"):
        merge_duplicate_contacts(spark, source, str(tmp_path / day))
        source = resolve_published_source(spark, source, str(tmp_path / day))
    assert sorted(collect_rows(upsert_contacts(spark, source), "id", "email")) == [
        (1, "a"),
        (3, "new"),
    ]


FEED_BY_WRITE = {
    "upsert_contacts": "contact_imports",
    "append_interactions": "interaction_feed",
    "insert_leads_by_email": "lead_imports",
    "update_lead_stage": "stage_moves",
    "insert_orders_by_email": "order_imports",
    "update_order_status": "order_updates",
}


def test_preview_counts_match_consecutive_full_runs(spark, awkward, tmp_path):
    source, applied = awkward, Counter()
    for output in (str(tmp_path / "first"), str(tmp_path / "second")):
        preview = {
            row[:2]: row[2] for row in collect_rows(preview_feeds(spark, source))
        }
        jobs.run_all_in_order(spark, source, output)
        actual = Counter()
        for step_name, feed in FEED_BY_WRITE.items():
            quarantine_df = read_output(spark, f"{output}/{step_name}", "quarantine")
            for (reasons,) in collect_rows(quarantine_df, "reasons"):
                actual.update((feed, reason) for reason in reasons.split(","))
            total_applied = read_output(
                spark, f"{output}/{step_name}", f"applied_{feed}"
            ).count()
            actual[feed, "already_applied"] = applied[feed]
            actual[feed, "accepted"], applied[feed] = (
                total_applied - applied[feed],
                total_applied,
            )
        assert preview == +actual
        source = resolve_published_source(spark, source, output)


def test_full_run_reports_share_table_scans(spark, awkward, output, monkeypatch):
    lineage = {}
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        lineage[path] = {
            file.partition(".parquet")[0] for file in writer._df.inputFiles()
        }
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    run_plan(
        spark, replace(jobs.FULL_RUN_PLAN, writes={}), awkward, output, at("2025-01-01")
    )
    assert len(lineage) == 23
    assert (
        sum(
            any(path.endswith("/interactions") for path in inputs)
            for inputs in lineage.values()
        )
        == 2
    )
    assert (
        sum(
            any("/contact_profiles/" in path for path in inputs)
            for inputs in lineage.values()
        )
        == 1
    )
