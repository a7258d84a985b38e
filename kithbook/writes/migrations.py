"""Migrate a stored table's columns and validation rules. Changes apply to all later writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.quality.audit import Rule, breaches, allowed_values_rule
from kithbook.schema import CONTACTS, UPDATED_AT, Field, Table
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import SchemaMismatch, Source, read_with_stored_schema
from kithbook.writes.amendments import SchemaChanges
from kithbook.writes.rows import get_default_value

# A Field adds a column. A Rule adds a constraint, replacing any existing rule with the same name.
Migration = Field | Rule


def allow_values(column: str, values: Sequence[str]) -> Rule:
    """Return a migration that sets or replaces a column's allowed values."""
    return allowed_values_rule(f"bad_{column}", column, values)


def with_new_column(
    df: DataFrame, field: Field, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Add a column backfilled with its default. Raises if the name exists (case-insensitive)."""
    if field.name.lower() in (name.lower() for name in df.columns):
        raise SchemaMismatch(f"the column {field.name} exists already")
    if field.required and field.default is None and not field.clocked:
        raise SchemaMismatch(f"the required column {field.name} needs a default")
    if field.unique or field.parent or field.allowed or field.non_negative:
        raise ValueError(f"state what {field.name} may hold as a rule of its own")
    backfilled_df = df.withColumn(field.name, get_default_value(field, clock))
    return _record_migration(SchemaChanges.of(df), field).attach_to(backfilled_df)


def add_column_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    table: Table = CONTACTS,
    field: Field = UPDATED_AT,
) -> DataFrame:
    """Add and backfill the missing column ``field``, then publish and return the table.

    The default also applies to rows inserted by later writes.
    """
    old_table = Table(
        table.name, tuple(f for f in table.fields if f.name != field.name)
    )

    def build(staging: Draft) -> None:
        staging.write(
            table.name,
            with_new_column(
                read_with_stored_schema(spark, source, old_table), field, clock
            ),
        )

    folder = run_step(
        spark,
        "add_column_backfill",
        source,
        output,
        [old_table],
        build,
        clock=clock,
        field=field,
    )
    return read_output(spark, folder, table.name)


def migrate_table(
    spark: SparkSession,
    source: Source,
    table: Table,
    migrations: Sequence[Migration],
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Apply migrations in order, and return each one's ``position``, ``name`` and ``outcome``.

    A rule that any existing row violates is marked ``refused`` and has no effect; the violating
    rows are published as ``breaches``. A previously applied migration is marked
    ``already_applied``. One scan validates all rules, and a second rewrites the table.
    """

    def build(staging: Draft) -> None:
        df = read_with_stored_schema(spark, source, table)
        schema_changes = SchemaChanges.of(df)
        pending = {
            n: m
            for n, m in enumerate(migrations, 1)
            if repr(m) not in schema_changes.migrations
        }
        for field in (m for m in pending.values() if isinstance(m, Field)):
            df = with_new_column(df, field, clock)
        violations_df = staging.write(
            "breaches", _find_violations_by_position(df, table, pending)
        )
        violation_counts = dict(violations_df.groupBy("position").count().collect())

        log_rows = []
        for position, migration in enumerate(migrations, 1):
            outcome = "refused" if position in violation_counts else "already_applied"
            if position in pending and position not in violation_counts:
                outcome, schema_changes = "accepted", _record_migration(
                    schema_changes, migration
                )
            log_rows.append(
                (position, migration.name, outcome, violation_counts.get(position, 0))
            )
        log_schema = "position int, name string, outcome string, breach_count bigint"
        log_df = spark.createDataFrame(log_rows, log_schema)
        staging.write_all(
            {table.name: schema_changes.attach_to(df), "migrations": log_df}
        )

    step_name = f"migrate_{table.name}"
    folder = run_step(
        spark, step_name, source, output, [table], build, clock=clock, steps=migrations
    )
    return read_output(spark, folder, "migrations")


def _find_violations_by_position(
    df: DataFrame, table: Table, pending: dict[int, Migration]
) -> DataFrame:
    rules = [replace(m, name=str(n)) for n, m in pending.items() if isinstance(m, Rule)]
    violations_df = breaches(df, table, rules or [Rule("0", "true", table.key)])
    return violations_df.select(
        F.col("rule").cast("int").alias("position"), "row_id", "value"
    )


def _record_migration(
    schema_changes: SchemaChanges, migration: Migration
) -> SchemaChanges:
    columns = dict(schema_changes.columns)
    rules = dict(schema_changes.rules)
    if isinstance(migration, Rule):
        rules[migration.name] = migration.condition
    else:
        default_spec = {"default": migration.default, "clocked": migration.clocked}
        columns[migration.name] = {
            "type": migration.data_type.simpleString(),
            "filling": default_spec,
        }
        if migration.required:
            rules[f"missing_{migration.name}"] = f"`{migration.name}` IS NOT NULL"
    return SchemaChanges(columns, rules, [*schema_changes.migrations, repr(migration)])
