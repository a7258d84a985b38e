"""The jobs shuffle and write their large columns as seldom as they can, with the same results."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.plans import jobs
from kithbook.plans.plan import run_plan
from kithbook.schema import CONTACT_IMPORTS, CONTACTS, LEAD_IMPORTS
from kithbook.sources.tables import read_table, read_tables
from kithbook.writes.contacts import validate_contact_imports
from kithbook.writes.leads import judge_lead_imports
from tests.support import collect_row_counts, executed_plan, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("plan", [jobs.FULL_RUN_PLAN, jobs.LEAD_PLAN, jobs.ORDER_PLAN])
def test_the_reports_of_a_job_share_one_join_of_the_contacts(
    spark, tables, output, monkeypatch, plan
):
    # Made-up rows, with missing, repeated and dangling keys on purpose.
    source = tables(
        contacts=[{"name": "Kim"}, {"name": "Kim"}, {}, {"id": 3}, {}, {"id": None}],
        leads=[
            {"lead_score": "Hot"},
            {"id": 1},
            *({"contact_id": n} for n in (2, 3, 9, None)),
        ],
        customers=[{}, {}, *({"contact_id": n} for n in (3, 5, 9, None))],
        customer_orders=[
            {"amount": "500.00"},
            *({"customer_id": n} for n in (2, 3, 5, 6, None)),
        ],
        interactions=[
            {},
            {"channel": "Phone"},
            *({"contact_id": n} for n in (5, 9, None)),
        ],
    )
    writer, inputs = type(spark.range(0).write), []
    write = writer.parquet

    def recording_write(self, *arguments, **options):
        inputs.append(" ".join(self._df.inputFiles()))
        write(self, *arguments, **options)

    monkeypatch.setattr(writer, "parquet", recording_write)
    outcome = run_plan(spark, replace(plan, writes={}), source, output, DEFAULT_CLOCK)
    assert sum("/contacts.parquet" in files for files in inputs) == 1
    for report in plan.reports:
        published = outcome.report(report)
        alone = report(spark, source)
        assert published.dtypes == alone.dtypes, report.__name__
        assert collect_row_counts(published) == collect_row_counts(
            alone
        ), report.__name__


def test_contact_imports_are_judged_in_one_shuffle(spark, tables):
    lines = read_table(
        spark, tables(contact_imports=[{}, {"name": None}]), CONTACT_IMPORTS
    )
    with settings(spark, NO_BROADCAST):
        assert executed_plan(validate_contact_imports(lines)).count("Exchange") == 1


def test_refusing_whole_batches_resolves_the_emails_once(spark, tables):
    source = tables(contacts=[{}], lead_imports=[{}, {}])
    with settings(spark, NO_BROADCAST):
        verdicts = judge_lead_imports(
            *read_tables(spark, source, LEAD_IMPORTS, CONTACTS)
        )
        assert executed_plan(verdicts).count("Join") == 1


@pytest.mark.parametrize("min_rows_to_split", ["1", "25000"])
def test_batches_get_the_same_verdicts_whether_or_not_one_is_hot(
    spark, tables, min_rows_to_split
):
    # Made-up lines: a repeated email, a missing name, a redelivery, and lines without a batch.
    lines = [
        *[{"batch_id": 1, "email": "a@x"}] * 2,
        *[{"batch_id": 1}] * 20,
        {"batch_id": 2, "name": None},
        {"batch_id": 2},
        *[{"batch_id": 3, "line_id": 99, "name": "Kim", "email": "a@x"}] * 2,
        *[{"batch_id": 4, "email": None}] * 2,
        *[{"batch_id": None, "email": "b@x"}] * 2,
        {"batch_id": None, "name": None},
    ]
    feed = read_table(spark, tables(contact_imports=lines), CONTACT_IMPORTS)
    with settings(
        spark, NO_BROADCAST | {"spark.kithbook.minRowsToSplit": min_rows_to_split}
    ):
        verdicts = collect_row_counts(
            validate_contact_imports(feed), "batch_id", "reasons"
        )
    assert verdicts == Counter(
        {
            (1, "repeated_email"): 2,
            (1, "batch_refused"): 20,
            (2, "missing_name"): 1,
            (2, "batch_refused"): 1,
            (3, None): 1,
            (4, "missing_email"): 2,
            (None, None): 2,
            (None, "missing_name"): 1,
        }
    )


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY")],
)
def test_output_is_compressed_with_zstd_unless_the_session_names_a_codec(
    spark, tables, output, chosen, codec
):
    with settings(spark, chosen):
        jobs.run_contact_book(spark, tables(contacts=[{}], interactions=[{}]), output)
    files = [pq.read_metadata(path) for path in Path(output).rglob("part-*.parquet")]
    assert {
        file.row_group(0).column(0).compression for file in files if file.num_rows
    } == {codec}
