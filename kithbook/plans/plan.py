"""Run a plan's writes and reports so that a restart resumes where the previous run stopped."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kithbook.concurrency import run_concurrently
from kithbook.reports.summaries import Summary
from kithbook.schema import Table
from kithbook.sources.publishing import (
    Draft,
    fingerprint_inputs,
    resolve_output_folder,
    publish,
)
from kithbook.sources.tables import (
    Source,
    get_source_folders,
    read_table,
    verify_tables,
)

Report = Callable[[SparkSession, Source], DataFrame]
Write = Callable[[SparkSession, Source, str, datetime], DataFrame]


@dataclass(frozen=True)
class Plan:
    """Write steps, keyed by output folder name, and the reports to run on the given tables.

    The writes named in ``aside`` are independent of the others and run concurrently with them. The
    ``summaries`` are computed once and shared by all reports; their groups run sequentially.
    """

    writes: dict[str, Write]
    reports: Sequence[Report]
    reported_tables: Sequence[Table]
    summaries: Sequence[Sequence[Summary]] = ()
    aside: Collection[str] = ()


@dataclass(frozen=True)
class Outcome:
    """Output locations of a completed plan. ``tables`` is a source for the next query or job."""

    spark: SparkSession
    output: str
    tables: Source

    def report(self, report: Report) -> DataFrame:
        return self.spark.read.parquet(report_folder(self.output, report))

    def summary(self, summary: Summary) -> DataFrame:
        return self.spark.read.parquet(_summary_folder(self.output, summary))


def report_folder(output: str, report: Report) -> str:
    return f"{output}/reports/{report.__name__}"


def _summary_folder(output: str, summary: Summary) -> str:
    return f"{output}/summaries/{summary.name}"


def run_plan(
    spark: SparkSession, plan: Plan, source: Source, output: str | None, clock: datetime
) -> Outcome:
    """Apply each write on top of the output of the preceding writes, then publish the reports.

    Every write and report is published atomically, and is skipped if already published.
    """
    if plan.writes and not get_source_folders(source):
        raise ValueError("a job that writes tables takes its input from folders")
    output = resolve_output_folder(spark, source, output)
    input_folders = get_source_folders(source)

    def run_sequentially(steps: Sequence[str]) -> None:
        for index, name in enumerate(steps):
            step_source = [
                *input_folders,
                *(f"{output}/{upstream}" for upstream in steps[:index]),
            ]
            plan.writes[name](spark, step_source, output, clock)

    if plan.writes:
        branches = [
            [name for name in plan.writes if name not in plan.aside],
            list(plan.aside),
        ]
        run_concurrently(
            spark, [partial(run_sequentially, steps) for steps in branches]
        )
        source = [*input_folders, *(f"{output}/{name}" for name in plan.writes)]
    _publish_reports(spark, plan, source, output)
    return Outcome(spark, output, source)


def _publish_reports(
    spark: SparkSession, plan: Plan, source: Source, output: str
) -> None:
    verify_tables(spark, source, *plan.reported_tables)
    request = {"inputs": fingerprint_inputs(spark, source, plan.reported_tables)}
    # A DataFrame's file listing is fixed when it is created, so all reports see the same snapshot.
    snapshot = {
        table.name: read_table(spark, source, table) for table in plan.reported_tables
    }

    def publish_summary(summary: Summary) -> DataFrame:
        summary_df = summary.compute(spark, snapshot)
        folder = _summary_folder(output, summary)
        publish(spark, folder, lambda staging: staging.fill(summary_df), request)
        return spark.read.schema(summary_df.schema).parquet(folder)

    def publish_report(report: Report) -> None:
        def build(staging: Draft) -> None:
            staging.fill(report(spark, snapshot))

        publish(spark, report_folder(output, report), build, request)

    for group in plan.summaries:
        dfs = run_concurrently(
            spark, [partial(publish_summary, summary) for summary in group]
        )
        for summary, summary_df in zip(group, dfs):
            snapshot |= {summary.name: summary_df, **summary.parts(summary_df)}
    run_concurrently(
        spark, [partial(publish_report, report) for report in plan.reports]
    )
