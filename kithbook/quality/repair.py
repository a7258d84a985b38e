"""Restore referential integrity in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.operators.joins import lookup, union_all
from kithbook.operators.skew import salted_key
from kithbook.quality.rules import find_missing_parent_ids
from kithbook.schema import STORED_TABLES
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import Source, read_with_stored_schema
from kithbook.writes.rows import used_ids

# Parents come before their children.
_FOREIGN_KEYS = [
    (table, field) for table in STORED_TABLES for field in table.fields if field.parent
]


def set_aside_orphans(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the child tables without orphaned rows, and return the keys of the removed rows.

    Removal cascades from an orphaned customer to its orders. No data is lost: the full rows are
    quarantined in ``orphaned_<table>``.
    """

    def build(staging: Draft) -> None:
        tables = {
            table.name: read_with_stored_schema(spark, source, table)
            for table in STORED_TABLES
        }
        repaired = {}
        for table, field in _FOREIGN_KEYS:
            child_df = tables[table.name]
            parent_df = (tables | repaired)[field.parent.name]
            missing_ids = find_missing_parent_ids(child_df, field.name, parent_df)
            join_key = salted_key(child_df, field.name)
            repaired[table.name] = lookup(child_df, missing_ids, join_key, "left_anti")
            repaired[f"orphaned_{table.name}"] = lookup(
                child_df, missing_ids, join_key, "left_semi"
            )
        staging.write_all(repaired | used_ids(spark, source))

    folder = run_step(spark, "set_aside_orphans", source, output, STORED_TABLES, build)
    return union_all(
        read_output(spark, folder, f"orphaned_{table.name}").select(
            F.lit(table.name).alias("table_name"),
            F.col("id").alias("row_id"),
            F.col(field.name).alias("parent_id"),
        )
        for table, field in _FOREIGN_KEYS
    )
