import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kithbook.sources.publishing import OutputConflict
from kithbook.streaming import aggregates, alerts, ingestion, runner, sink, sql, stages
from kithbook.streaming.runner import Pace
from kithbook.streaming.sink import Sink
from tests.support import assert_matches_sql, at, collect_rows, write_rows

STATED_IN_SQL = {
    ingestion.stream_append_interactions: sql.MESSAGE_OUTCOMES,
    ingestion.stream_upsert_contacts: sql.CONTACTS_AFTER_EACH_LINE,
    stages.stream_lead_stage: sql.LATEST_STAGES,
    aggregates.stream_contact_activity: sql.CONTACT_ACTIVITY,
    aggregates.stream_daily_channel_counts: sql.DAILY_CHANNEL_COUNTS,
    aggregates.stream_customer_tiers: sql.NAMED_CUSTOMER_TIERS,
    alerts.stream_unanswered_leads: sql.UNANSWERED_LEADS,
}


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_matches_sql(comparisons, query):
    comparisons[query].result()


STREAMED_TABLES = {
    ingestion.stream_append_interactions: ["interaction_feed"],
    ingestion.stream_upsert_contacts: ["contact_imports"],
    stages.stream_lead_stage: ["stage_moves"],
    aggregates.stream_contact_activity: ["interactions"],
    aggregates.stream_daily_channel_counts: ["interactions"],
    aggregates.stream_customer_tiers: ["customer_orders"],
    alerts.stream_unanswered_leads: ["leads", "interactions"],
}


class LandingDirectory:
    """A folder into which the rows of some tables are delivered file by file."""

    def __init__(self, folder, stored, query):
        self.folders = {
            name: Path(folder, f"{name}.parquet") for name in STREAMED_TABLES[query]
        }
        self.source = [stored, str(folder)]
        for path in self.folders.values():
            path.mkdir(parents=True)

    def next_file(self, name):
        return self.folders[name] / f"{len(list(self.folders[name].iterdir()))}.parquet"

    def deliver(self, **rows):
        for name, table_rows in rows.items():
            # A running stream must not see a file before it is complete.
            path = self.next_file(name)
            hidden = self.folders[name] / "_incoming"
            write_rows(hidden, name, table_rows)
            hidden.rename(path)

    def deliver_shuffled(self, parts, out_of):
        for name in self.folders:
            table = pq.read_table(f"{self.source[0]}/{name}.parquet")
            order = random.Random(0).sample(range(len(table)), len(table))
            for part in parts:
                pq.write_table(table.take(order[part::out_of]), self.next_file(name))


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_cuts_arrival_order_and_a_crash_do_not_change_the_result(
    spark, awkward, tmp_path, output, monkeypatch, query
):
    monkeypatch.setattr(sink, "BATCHES_PER_SNAPSHOT", 3)
    inbox = LandingDirectory(tmp_path / "inbox", awkward, query)
    publish = runner.publish

    def publish_then_crash(session, folder, build, request):
        publish(session, folder, build, request)
        if request == {"batch": 1}:
            raise OSError("stopped before Spark recorded the batch")

    inbox.deliver_shuffled(range(3), out_of=5)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(runner, "publish", publish_then_crash)
        query(spark, inbox.source, output, pace=Pace(files_per_batch=1))
    inbox.deliver_shuffled(range(3, 5), out_of=5)
    result = query(spark, inbox.source, output, pace=Pace(files_per_batch=1))

    assert Sink(spark, f"{output}/{query.__name__}").batches() == [0, 1, 2, 3, 4]
    statement = STATED_IN_SQL[query]
    if query is ingestion.stream_upsert_contacts:
        # Which new contact gets which id does depend on arrival.
        assert result.select("id").distinct().count() == result.count()
        result = result.drop("id")
        statement = f"SELECT * EXCLUDE (id) FROM ({statement})"
    assert_matches_sql(result, statement, awkward)


def test_redelivered_messages_are_logged_or_quarantined_once(
    spark, tables, tmp_path, output
):
    query = ingestion.stream_append_interactions
    inbox = LandingDirectory(
        tmp_path / "inbox", tables(contacts=[{}], interactions=[{"id": 70}]), query
    )
    assert query(spark, inbox.source, output).isEmpty()
    # Made-up messages, one of them cut off on purpose.
    good = {"message_id": 5, "payload": '{"notes": "a"}'}
    broken = {"message_id": 6, "payload": "{"}
    for more in ([], [{"message_id": 1, "payload": '{"notes": "b"}'}]):
        inbox.deliver(interaction_feed=[good, broken, *more])
        query(spark, inbox.source, output)
    written = Sink(spark, f"{output}/{query.__name__}")
    log = collect_rows(
        written.read(ingestion.APPENDED_INTERACTIONS), "id", "notes", "received_at"
    )
    assert sorted(log) == [(71, "a", at("2024-12-01")), (72, "b", at("2024-12-01"))]
    refused = written.read(ingestion.REJECTED_MESSAGES)
    assert collect_rows(refused, "payload", "outcome") == [("{", "bad_payload")]


def test_a_late_line_corrects_the_name_but_not_the_details_or_the_id(
    spark, tables, tmp_path, output
):
    query = ingestion.stream_upsert_contacts
    inbox = LandingDirectory(
        tmp_path / "inbox", tables(contacts=[{"name": "Kept", "email": "k"}]), query
    )

    def contacts_after(*lines):
        inbox.deliver(contact_imports=lines)
        return sorted(
            collect_rows(
                query(spark, inbox.source, output), "id", "name", "email", "phone"
            )
        )

    assert contacts_after(
        {"line_id": 9, "name": "Second", "email": "n", "phone": "9"}
    ) == [
        (1, "Kept", "k", None),
        (2, "Second", "n", "9"),
    ]
    assert contacts_after(
        {"line_id": 1, "name": "Other", "email": "a"},
        {"line_id": 2, "name": "First", "email": "n", "phone": "2"},
        {"line_id": 3, "name": "Ignored", "email": "k", "phone": "3"},
    ) == [(1, "Kept", "k", "3"), (2, "First", "n", "9"), (3, "Other", "a", None)]


def test_a_new_customer_is_announced_once(spark, tables, tmp_path, output):
    query = stages.stream_lead_stage
    inbox = LandingDirectory(tmp_path / "inbox", tables(leads=[{}]), query)
    for move_id, stage in [(5, "Won"), (6, "Lost"), (2, "Won"), (7, "Asleep")]:
        inbox.deliver(stage_moves=[{"move_id": move_id, "stage": stage}])
    result = query(spark, inbox.source, output, Pace(files_per_batch=1))
    assert collect_rows(result) == [(1, "Lost", 6, 3, 2, True)]
    written = Sink(spark, f"{output}/{query.__name__}")
    assert collect_rows(written.read(stages.NEW_CUSTOMERS)) == [(1,)]
    assert collect_rows(written.read(stages.REJECTED_MOVES), "move_id", "reasons") == [
        (7, "bad_stage")
    ]


def test_an_alert_falls_due_and_a_late_answer_withdraws_it(
    spark, tables, tmp_path, output
):
    query = alerts.stream_unanswered_leads
    inbox = LandingDirectory(tmp_path / "inbox", tables(), query)

    def alerts_on(day):
        returned = collect_rows(query(spark, inbox.source, output, at(day)), "lead_id")
        written = Sink(spark, f"{output}/{query.__name__}").read(alerts.ALERTS)
        assert collect_rows(written, "lead_id") == returned
        return returned

    inbox.deliver(
        leads=[{"created_at": "2024-05-01"}],
        interactions=[{"received_at": "2024-05-04T00:00:00.000001"}],
    )
    assert alerts_on("2024-05-03") == []
    assert alerts_on("2024-05-04") == [(1,)]
    inbox.deliver(interactions=[{"id": 2, "received_at": "2024-05-04"}])
    assert alerts_on("2024-12-31") == []


def test_a_small_batch_reads_only_the_slots_that_it_concerns(
    spark, tables, tmp_path, output, monkeypatch
):
    query = alerts.stream_unanswered_leads
    inbox = LandingDirectory(tmp_path / "inbox", tables(), query)
    early = {"created_at": "2023-05-01", "received_at": "2023-01-01"}
    inbox.deliver(leads=[early], interactions=[early])
    query(spark, inbox.source, output)
    opened, read = [], sink.Batch.read

    def read_and_record(batch, *what):
        opened.extend(read(batch, *what).inputFiles())
        return read(batch, *what)

    monkeypatch.setattr(sink.Batch, "read", read_and_record)
    later = {"id": 2, "created_at": "2024-05-01", "received_at": "2024-05-02"}
    inbox.deliver(leads=[later], interactions=[later])
    assert collect_rows(query(spark, inbox.source, output), "lead_id") == [(1,)]
    assert not opened


def test_a_job_with_an_interval_keeps_picking_up_files(spark, tables, tmp_path, output):
    query = aggregates.stream_contact_activity
    inbox = LandingDirectory(tmp_path / "inbox", tables(), query)
    written = Sink(spark, f"{output}/{query.__name__}")
    with ThreadPoolExecutor() as pool:
        job = pool.submit(query, spark, inbox.source, output, Pace(interval="1 second"))
        try:
            for number in (1, 2):
                inbox.deliver(interactions=[{"id": number}])
                deadline = time.monotonic() + 120
                while len(written.batches()) < number:
                    assert time.monotonic() < deadline and not job.done()
                    time.sleep(0.2)
        finally:
            for active in spark.streams.active:
                active.processAllAvailable()
                active.stop()
    assert collect_rows(job.result(), "interaction_count", "last_interaction_id") == [
        (2, 2)
    ]


def test_a_stream_does_not_resume_on_other_input(spark, tables, output):
    aggregates.stream_contact_activity(spark, tables(interactions=[{}]), output)
    with pytest.raises(OutputConflict):
        aggregates.stream_contact_activity(spark, tables(interactions=[{}]), output)


def test_a_stream_does_not_resume_without_its_checkpoint(spark, tables, output):
    Path(output, "stream_contact_activity", "batches", "0000000000").mkdir(parents=True)
    with pytest.raises(OutputConflict, match="checkpoint is lost"):
        aggregates.stream_contact_activity(spark, tables(interactions=[{}]), output)
