"""Shared logic for writes that update a single column of existing rows from a feed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.operators.joins import JoinKey, lookup
from kithbook.operators.skew import salted_key
from kithbook.quality.rules import build_field_checks
from kithbook.schema import Table
from kithbook.sources.publishing import Draft, run_step
from kithbook.sources.tables import Source, read_with_stored_schema, read_table
from kithbook.sources.workspace import ScratchSpace
from kithbook.writes.amendments import SchemaChanges
from kithbook.writes.layout import clustered
from kithbook.writes.ledger import Ledger, PreparedWrite
from kithbook.writes.rows import stamp_updated_at, update_rows
from kithbook.writes.verdicts import accepted, salt_feed_key, judge, refused


@dataclass(frozen=True)
class UpdateSpec:
    """An update in which each feed row sets ``column`` where ``key`` equals its ``target``."""

    name: str
    feed: Table
    table: Table
    column: str
    target: str
    key: str

    def judge(
        self, requests_df: DataFrame, schema_changes: SchemaChanges = SchemaChanges()
    ) -> DataFrame:
        """Reject requests with an invalid value. Any transition between valid values is allowed."""
        base_checks = build_field_checks(self.feed.field(self.column))
        migrated_checks = schema_changes.faults()
        return judge(
            requests_df,
            {
                name: migrated_checks.get(name, check)
                for name, check in base_checks.items()
            },
        )

    def changes(self, validated_df: DataFrame) -> DataFrame:
        """Return the ``number`` and ``new_<column>`` of the latest accepted request per ``key``."""
        return (
            accepted(validated_df)
            .dropna(subset=self.target)
            .groupBy(F.col(self.target).alias("key"))
            .agg(
                F.max(self.feed.key).alias("number"),
                F.max_by(self.column, self.feed.key).alias(f"new_{self.column}"),
            )
        )

    def prepare(
        self,
        spark: SparkSession,
        source: Source,
        clock: datetime,
        scratch: ScratchSpace,
    ) -> PreparedWrite:
        stored_df = read_with_stored_schema(spark, source, self.table)
        ledger = Ledger(spark, source, self.feed, scratch)
        schema_changes = SchemaChanges.of(stored_df)
        join_key = (
            self.key if self.key == self.table.key else salted_key(stored_df, self.key)
        )
        validated_df = self.judge(ledger.pending, schema_changes)
        if schema_changes.rules:
            validated_df = scratch.materialize(
                self._refuse_breaches(validated_df, stored_df, join_key, clock)
            )

        changes_df = lookup(self.changes(validated_df), ledger.sequence, "key", "left")
        is_stale = (F.col("number") < F.col("changed_by")).alias(f"keep_{self.column}")
        updates_df = changes_df.select(
            F.col("key").alias(self.key), f"new_{self.column}", is_stale
        )
        high_water_mark = F.greatest("number", "changed_by").alias("changed_by")
        tables = {
            self.table.name: update_rows(stored_df, updates_df, join_key, clock),
            **ledger.advance(changes_df.select("key", "made_by", high_water_mark)),
            **ledger.settle(validated_df.distinct()),
        }
        return PreparedWrite(validated_df.distinct(), tables)

    def _refuse_breaches(
        self,
        validated_df: DataFrame,
        stored_df: DataFrame,
        join_key: JoinKey,
        clock: datetime,
    ) -> DataFrame:
        """Also reject requests that would make any target row violate a rule from a migration."""
        requests_by_key = accepted(validated_df).groupBy(
            F.col(self.target).alias(self.key)
        )
        candidate_df = lookup(
            stored_df,
            requests_by_key.agg(F.collect_set(self.column).alias("_values")),
            join_key,
        )
        candidate_df = stamp_updated_at(candidate_df, F.lit(True), clock)
        candidate_df = candidate_df.withColumn(self.column, F.explode("_values"))
        violations_df = (
            refused(judge(candidate_df, SchemaChanges.of(stored_df).faults()))
            .groupBy(F.col(self.key).alias(self.target), self.column)
            .agg(F.min("reasons").alias("_breach"))
        )
        flagged_df = lookup(
            validated_df,
            violations_df,
            [salt_feed_key(validated_df, self.target), self.column],
            "left",
        )
        return flagged_df.withColumn("reasons", F.coalesce("reasons", "_breach")).drop(
            "_breach"
        )


def run_update(
    spark: SparkSession,
    spec: UpdateSpec,
    source: Source,
    output: str | None,
    clock: datetime,
    cluster: bool = False,
) -> DataFrame:
    """Publish the updated table, the ledger and the quarantine; return the table."""
    feed, table = spec.feed, spec.table

    def stage_tables(staging: Draft) -> None:
        tables = spec.prepare(spark, source, clock, staging).tables
        if cluster:
            tables[table.name] = clustered(tables[table.name], table)
        staging.write_all(tables)

    output_dir = run_step(
        spark,
        spec.name,
        source,
        output,
        [table, feed],
        stage_tables,
        clock=clock,
        cluster=cluster,
    )
    return read_table(spark, output_dir, table)
