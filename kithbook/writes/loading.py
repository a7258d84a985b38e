"""Shared logic for appending feed rows to a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kithbook.concurrency import run_concurrently
from kithbook.schema import Table
from kithbook.sources.publishing import Draft, fingerprint_paths, read_output, run_step
from kithbook.sources.tables import (
    Source,
    get_increment_name,
    read_with_stored_schema,
    read_tables,
)
from kithbook.sources.workspace import ScratchSpace
from kithbook.writes.amendments import SchemaChanges
from kithbook.writes.layout import clustered
from kithbook.writes.ledger import Ledger, PreparedWrite
from kithbook.writes.rows import as_new_rows, assign_ids, highest_id
from kithbook.writes.verdicts import accepted

ADDED = "added"


@dataclass(frozen=True)
class Load:
    """Configuration for appending a feed to a table.

    ``judge`` takes the feed, the ``lookups`` tables and a ``Validator``, and returns the
    deduplicated feed rows with their rejection ``reasons``. ``convert`` takes those rows and the
    clock, and converts the values to their storage format. New ids are assigned in ascending
    ``order``. ``offered`` is an optional path to read instead of the feed, such as a quarantine.
    """

    name: str
    feed: Table
    table: Table
    lookups: tuple[Table, ...]
    order: tuple[str, ...]
    judge: Callable[..., DataFrame]
    convert: Callable[[DataFrame, datetime], DataFrame] = lambda df, clock: df
    offered: str | None = None

    def prepare(
        self,
        spark: SparkSession,
        source: Source,
        clock: datetime,
        scratch: ScratchSpace,
    ) -> PreparedWrite:
        """Prepare the load, returning the unchanged table and the ``added`` rows separately."""
        existing_df = read_with_stored_schema(spark, source, self.table)
        ledger = Ledger(spark, source, self.feed, scratch, self.offered)
        schema_changes = SchemaChanges.of(existing_df)
        table = schema_changes.widen(self.table)

        def to_table_rows(df: DataFrame) -> DataFrame:
            return as_new_rows(self.convert(df, clock), table, clock)

        lookups = read_tables(spark, source, *self.lookups)
        validation_plan = self.judge(
            ledger.pending, *lookups, judge=schema_changes.judge_as(to_table_rows)
        )
        validated_df, max_id = run_concurrently(
            spark,
            [
                lambda: scratch.materialize(validation_plan),
                lambda: highest_id(spark, source, self.table),
            ],
        )
        numbered_df = assign_ids(
            to_table_rows(accepted(validated_df)), self.order, max_id
        )
        added_df = numbered_df.select(self.feed.key, *table.columns)
        return PreparedWrite(
            validated_df,
            {table.name: existing_df, ADDED: added_df, **ledger.settle(validated_df)},
        )


def run_load(
    spark: SparkSession,
    load: Load,
    source: Source,
    output: str | None,
    clock: datetime,
    cluster: bool = False,
    copy: bool = True,
) -> DataFrame:
    """Publish the updated table, its ``added`` rows, the ledger and the quarantine.

    Set ``cluster`` to sort the rows written to the table by foreign key. With ``copy=False`` only
    new rows are written, and readers combine this output folder with the earlier ones.

    Returns the inserted rows, each with the sequence number of its source feed row.
    """
    feed, table = load.feed, load.table

    def build(staging: Draft) -> None:
        output_tables = load.prepare(spark, source, clock, staging).tables
        existing_df = output_tables.pop(table.name)
        added_df = output_tables.pop(ADDED)

        def append_rows() -> None:
            new_df = staging.write(ADDED, added_df).drop(feed.key)
            base_df = existing_df if copy else existing_df.limit(0)
            combined_df = base_df.unionByName(new_df, allowMissingColumns=True)
            name = table.name if copy else get_increment_name(table)
            staging.write(
                name, clustered(combined_df, table) if cluster else combined_df
            )

        run_concurrently(spark, [append_rows, lambda: staging.write_all(output_tables)])

    input_tables = [table, *load.lookups]
    parameters = {"clock": clock, "cluster": cluster, "copy": copy}
    if load.offered:
        parameters["offered"] = fingerprint_paths(spark, [load.offered])
    else:
        input_tables.append(feed)
    folder = run_step(
        spark, load.name, source, output, input_tables, build, **parameters
    )
    return read_output(spark, folder, ADDED)
