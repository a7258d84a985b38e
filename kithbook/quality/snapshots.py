"""Change data capture by comparing the rows of two snapshots of the stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.concurrency import run_concurrently
from kithbook.operators.joins import union_all, filter_parents_without_children
from kithbook.schema import STORED_TABLES, Table
from kithbook.sources.publishing import (
    Draft,
    fingerprint_inputs,
    resolve_output_folder,
    read_output,
    run_step,
)
from kithbook.sources.tables import Source, read_with_stored_schema, verify_tables
from kithbook.sources.workspace import ScratchSpace

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd G HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def diff_snapshots(
    spark: SparkSession, older: Source, newer: Source, output: str | None = None
) -> DataFrame:
    """Publish ``changes_to_<table>`` with the ``old`` and ``new`` row for each changed id.

    Returns the changed ids, each labeled as an insert, a delete, or an update with its
    ``changed_columns``. Comparison is null-safe, and a column missing from one snapshot is treated
    as null there.
    """

    def write_table_diff(staging: Draft, table: Table) -> None:
        old_df, new_df = (
            read_with_stored_schema(spark, snapshot, table)
            for snapshot in (older, newer)
        )
        staging.write(f"changes_to_{table.name}", diff_rows(old_df, new_df, staging))

    def build(staging: Draft) -> None:
        verify_tables(spark, older, *STORED_TABLES)
        run_concurrently(
            spark,
            [partial(write_table_diff, staging, table) for table in STORED_TABLES],
        )

    output = resolve_output_folder(spark, older, output)
    old_fingerprint = fingerprint_inputs(spark, older, STORED_TABLES)
    folder = run_step(
        spark,
        "diff_snapshots",
        newer,
        output,
        STORED_TABLES,
        build,
        since=old_fingerprint,
    )
    return union_all(
        read_output(spark, folder, f"changes_to_{table.name}").select(
            F.lit(table.name).alias("table_name"),
            "row_id",
            "change_kind",
            "changed_columns",
        )
        for table in STORED_TABLES
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Diff rows by id. Most are unchanged, so compare hashes first to avoid shuffling them."""
    empty_df = old_df.unionByName(new_df, allowMissingColumns=True).limit(0)
    old_df, new_df = (
        empty_df.unionByName(df, allowMissingColumns=True) for df in (old_df, new_df)
    )

    def join_snapshots(
        value: Column, before_df: DataFrame, after_df: DataFrame
    ) -> DataFrame:
        old_values = before_df.select("id", value.alias("old"))
        new_values = after_df.select("id", value.alias("new"))
        return old_values.join(new_values, "id", "full")

    row_struct = F.struct(*empty_df.columns)
    row_hashes = join_snapshots(
        F.unhex(F.sha2(F.to_json(row_struct, _LOSSLESS_JSON_OPTIONS), 256)),
        old_df,
        new_df,
    )
    changed_ids = scratch.materialize(
        row_hashes.filter(~F.col("old").eqNullSafe(F.col("new"))).select("id")
    )
    old_row, new_row = F.col("old"), F.col("new")
    change_kind = (
        F.when(old_row.isNull(), "insert")
        .when(new_row.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = (
        F.when(~old_row[name].eqNullSafe(new_row[name]), name)
        for name in sorted(empty_df.columns)
    )
    return join_snapshots(
        row_struct,
        *(df.join(changed_ids, "id", "left_semi") for df in (old_df, new_df)),
    ).select(
        F.col("id").alias("row_id"),
        change_kind.alias("change_kind"),
        F.when(change_kind == "update", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        "old",
        "new",
    )


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply published inserts, updates and deletes to a table from the older snapshot."""
    unchanged = filter_parents_without_children(df, changes, "row_id")
    upserts = changes.filter(F.col("new").isNotNull()).select("new.*")
    return unchanged.unionByName(upserts, allowMissingColumns=True)
