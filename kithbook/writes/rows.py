"""Shared write helpers: defaults, id assignment, update timestamps and atomic validation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.times import DEFAULT_CLOCK, timestamp_literal, utc_date
from kithbook.operators.joins import JoinKey, lookup, union_all
from kithbook.operators.running import running_count, with_running_measures
from kithbook.quality.rules import violations
from kithbook.schema import DATE, ID, STORED_TABLES, TEXT, Field, Table, children_of
from kithbook.sources.tables import (
    SchemaMismatch,
    Source,
    has_table,
    read_with_stored_schema,
    read_if_present,
    read_table,
    find_schema_differences,
)
from kithbook.sources.workspace import materialize
from kithbook.writes.amendments import SchemaChanges

_MAX_ID = 2**63 - 1
# Steps that delete rows publish this table so that deleted ids are never reused.
USED_IDS = Table("used_ids", (Field("table_name", TEXT), Field("id", ID)))


class WriteRefused(ValueError):
    """Raised when an atomic write violates a rule. ``violations`` lists every offending row."""

    def __init__(self, message: str, violations_df: DataFrame):
        super().__init__(message)
        self.violations = violations_df


def raise_on_violations(violations_df: DataFrame, table: Table) -> None:
    examples = [row.asDict() for row in violations_df.take(3)]
    if examples:
        raise WriteRefused(
            f"nothing was written to {table.name}; first faults: {examples}",
            violations_df,
        )


def get_default_value(field: Field, clock: datetime) -> Column:
    """Return the default value for new rows that omit this field."""
    if field.clocked:
        return (
            utc_date(timestamp_literal(clock))
            if field.data_type == DATE
            else timestamp_literal(clock)
        )
    return F.lit(field.default).cast(field.data_type)


def apply_defaults(
    rows: DataFrame, table: Table, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Add missing columns, except the id, with their defaults. Explicit nulls are preserved."""
    missing_fields = [
        field for field in table.fields[1:] if field.name not in rows.columns
    ]
    return rows.withColumns(
        {field.name: get_default_value(field, clock) for field in missing_fields}
    )


def as_new_rows(rows: DataFrame, table: Table, clock: datetime) -> DataFrame:
    """Return the rows with defaults applied and a null id, to be assigned later."""
    return apply_defaults(rows, table, clock).withColumn("id", F.lit(None).cast(ID))


def default_where_null(rows: DataFrame, field: Field, clock: datetime) -> DataFrame:
    """Replace nulls with the field's default, for feeds where null means "not provided"."""
    return rows.withColumn(
        field.name, F.coalesce(field.name, get_default_value(field, clock))
    )


def highest_id(spark: SparkSession, source: Source, table: Table) -> int:
    """Return the table's id high-water mark, after which new ids are assigned.

    Includes the ids of deleted rows. Also includes dangling foreign keys, since a new row could
    otherwise be linked to unrelated orphan rows. Ids in the upper half of the unused range are
    treated as sentinel values that id assignment never reaches. Parquet statistics avoid most of
    the scanning.
    """
    max_used_id = max(_get_max_used_id(spark, source, table).first().id or 0, 0)
    foreign_key_dfs = [
        read_table(spark, source, child).select(F.col(field.name).alias("id"))
        for child, field in children_of(table)
        if has_table(spark, source, child)
    ]
    if not foreign_key_dfs:
        return max_used_id
    is_dangling = (F.col("id") > max_used_id) & (
        F.col("id") <= (max_used_id + _MAX_ID) // 2
    )
    return (
        union_all(foreign_key_dfs).filter(is_dangling).agg(F.max("id")).first()[0]
        or max_used_id
    )


def used_ids(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Return the highest id ever used in each table, for a step to publish."""
    return {
        USED_IDS.name: union_all(
            _get_max_used_id(spark, source, t) for t in STORED_TABLES
        )
    }


def _get_max_used_id(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    recorded_ids = read_if_present(spark, source, USED_IDS).filter(
        F.col("table_name") == table.name
    )
    ids = read_table(spark, source, table).select("id").union(recorded_ids.select("id"))
    return ids.select(F.lit(table.name).alias("table_name"), F.max("id").alias("id"))


def assign_ids(rows: DataFrame, order_by: Sequence[str], after: int) -> DataFrame:
    """Assign sequential ids from ``after + 1`` by ``order_by``, regardless of partitioning."""
    numbered_df = with_running_measures(rows, [], order_by, id=running_count())
    return numbered_df.withColumn("id", F.col("id") + after)


def insert_rows(
    source: Source,
    table: Table,
    rows: DataFrame,
    order_by: Sequence[str],
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Return the table with ``rows`` appended. Raises ``WriteRefused`` on any violation."""
    spark = rows.sparkSession
    existing_df = read_with_stored_schema(spark, source, table)
    max_id = highest_id(spark, source, table)
    schema_changes = SchemaChanges.of(existing_df)
    table = schema_changes.widen(table)
    filled_df = apply_defaults(materialize(rows), table, clock)
    new_df = assign_ids(filled_df, order_by, max_id).select(table.columns)
    if differences := find_schema_differences(table, new_df.schema):
        raise SchemaMismatch("; ".join(differences))
    parents = {
        f.parent.name: read_table(spark, source, f.parent)
        for f in table.fields
        if f.parent
    }
    raise_on_violations(
        violations(table, new_df, existing_df, parents, schema_changes.faults()), table
    )
    return existing_df.unionByName(new_df, allowMissingColumns=True)


def stamp_updated_at(rows: DataFrame, is_matched: Column, clock: datetime) -> DataFrame:
    """Set ``updated_at``, if present, on every matched row, even if its values are unchanged."""
    if "updated_at" not in rows.columns:
        return rows
    updated_at = F.when(is_matched, timestamp_literal(clock)).otherwise(
        F.col("updated_at")
    )
    return rows.withColumn("updated_at", updated_at)


def update_rows(
    rows: DataFrame, changes: DataFrame, on: JoinKey, clock: datetime
) -> DataFrame:
    """Apply ``changes`` (at most one per key) and set ``updated_at`` on the matched rows.

    Each ``new_x`` column in ``changes`` overwrites column ``x``, even with null, unless the
    change's ``keep_x`` is true.
    """
    is_matched = F.col("_matched")
    joined_df = lookup(rows, changes.withColumn("_matched", F.lit(True)), on, "left")

    def should_update(name: str) -> Column:
        keep_existing = (
            F.col(f"keep_{name}") if f"keep_{name}" in changes.columns else F.lit(False)
        )
        return is_matched & ~keep_existing.eqNullSafe(True)

    updated_cols = {
        name: F.when(should_update(name), F.col(f"new_{name}")).otherwise(F.col(name))
        for name in rows.columns
        if f"new_{name}" in changes.columns
    }
    return stamp_updated_at(
        joined_df.withColumns(updated_cols), is_matched, clock
    ).select(rows.columns)
