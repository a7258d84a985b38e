"""Incremental maintenance of per-customer totals as orders and payments arrive.

Each refresh publishes a new version based on the previous one, processing only new order and
update files. Applied updates are recorded alongside the totals, so duplicate deliveries and stale
out-of-order updates have no effect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.analytics.revenue import STATUS_TOTALS
from kithbook.functions.money import zero_if_null
from kithbook.operators.joins import lookup, union_all
from kithbook.operators.latest import first_per_key
from kithbook.schema import ORDER_UPDATES, ORDERS, Table
from kithbook.sources import storage
from kithbook.sources.publishing import (
    Draft,
    fingerprint_inputs,
    resolve_output_folder,
    read_json,
    read_output,
    run_step,
)
from kithbook.sources.tables import (
    Source,
    dataset_path,
    get_source_folders,
    create_empty_df,
    read_table,
    resolve_table_paths,
)
from kithbook.writes.orders import STATUS_UPDATE

TOTALS_TABLE = "customer_totals"
_STATUSES_TABLE = "order_statuses"
_STATUS_SCHEMA = "id bigint, number bigint, new_status string"
_BASE = "stored_totals"
_REFRESHED = "refreshed_totals"


def refresh_customer_totals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build baseline customer totals, then publish a version with status updates applied.

    Rerun with the same output to process new orders or updates incrementally. ``paid_change`` and
    ``changed_orders`` are relative to the statuses in the orders table. Rewriting an existing
    order file triggers a full rebuild.
    """
    output = resolve_output_folder(spark, source, output)
    order_files, update_files = (
        _list_file_states(spark, source, table) for table in (ORDERS, ORDER_UPDATES)
    )
    names = storage.list_names(spark, output)
    versions = [f"{output}/{name}" for name in names if name.startswith(_REFRESHED)]
    suffix = f"_{len(versions):08}" if versions else ""
    checkpoint = read_json(spark, versions[-1], "seen") if versions else None
    if checkpoint and (checkpoint["orders"], checkpoint["updates"]) == (
        order_files,
        update_files,
    ):
        return read_output(spark, versions[-1], TOTALS_TABLE)

    def write_base_totals(staging: Draft) -> None:
        orders = read_table(spark, source, ORDERS)
        staging.write(
            TOTALS_TABLE,
            _sum_by_customer([_order_contributions(orders, F.col("status"))]),
        )

    if checkpoint and checkpoint["orders"].items() <= order_files.items():
        base_folder = versions[-1]
    else:
        base_folder = run_step(
            spark, _BASE + suffix, source, output, [ORDERS], write_base_totals
        )
        checkpoint = {
            "orders": order_files,
            "updates": {},
            "first_version": len(versions),
        }

    def write_refreshed_totals(staging: Draft) -> None:
        applied_updates = _read_applied_statuses(
            spark, versions[checkpoint["first_version"] :]
        )
        requests = _read_new_files(
            spark, source, ORDER_UPDATES, update_files, checkpoint["updates"]
        )
        changes = staging.write(
            _STATUSES_TABLE, _new_status_changes(applied_updates, requests)
        )
        new_orders = _read_new_files(
            spark, source, ORDERS, order_files, checkpoint["orders"]
        )
        all_orders = _read_new_files(spark, source, ORDERS, order_files, {})
        deltas = _compute_deltas(all_orders, new_orders, applied_updates, changes)
        staging.write(
            TOTALS_TABLE,
            _sum_by_customer([read_output(spark, base_folder, TOTALS_TABLE), *deltas]),
        )
        staging.write_json(
            "seen", checkpoint | {"orders": order_files, "updates": update_files}
        )

    folder = run_step(
        spark,
        _REFRESHED + suffix,
        source,
        output,
        [ORDERS, ORDER_UPDATES],
        write_refreshed_totals,
    )
    return read_output(spark, folder, TOTALS_TABLE)


def _list_file_states(spark: SparkSession, source: Source, table: Table) -> dict:
    """Map each of a table's files to its state. A DataFrame source is treated as a single file."""
    if not get_source_folders(source):
        return fingerprint_inputs(spark, source, [table])
    listings = (
        storage.list_data_files(spark, path)
        for path in resolve_table_paths(spark, source, table)
    )
    return {file: state for listing in listings for file, state in listing.items()}


def _read_new_files(
    spark: SparkSession,
    source: Source,
    table: Table,
    files: Mapping,
    processed_files: Mapping,
) -> DataFrame:
    new_files = [
        file for file, state in files.items() if processed_files.get(file) != state
    ]
    if not new_files:
        return create_empty_df(spark, table.struct)
    if not get_source_folders(source):
        return read_table(spark, source, table)
    return spark.read.schema(table.struct).parquet(*new_files)


def _read_applied_statuses(spark: SparkSession, versions: Sequence[str]) -> DataFrame:
    paths = [dataset_path(version, _STATUSES_TABLE) for version in versions]
    return spark.read.schema(_STATUS_SCHEMA).parquet(*paths)


def _join_last_update(df: DataFrame, applied_updates: DataFrame) -> DataFrame:
    """Left join each order's latest applied update as the struct column ``last``."""
    latest_updates = first_per_key(
        applied_updates.join(df, "id", "left_semi"), ["id"], F.desc("number")
    )
    update_struct = F.struct("number", "new_status").alias("last")
    return df.join(latest_updates.select("id", update_struct), "id", "left")


def _new_status_changes(applied_updates: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each order's latest valid request, if it is newer than the last applied update.

    ``old_status`` is the status set by that applied update, or null if there is none.
    """
    latest_requests = STATUS_UPDATE.changes(
        STATUS_UPDATE.judge(requests)
    ).withColumnRenamed("key", "id")
    return (
        _join_last_update(latest_requests, applied_updates)
        .filter(F.col("last").isNull() | (F.col("number") > F.col("last.number")))
        .select(*latest_requests.columns, F.col("last.new_status").alias("old_status"))
    )


def _compute_deltas(
    orders: DataFrame,
    new_orders: DataFrame,
    applied_updates: DataFrame,
    changes: DataFrame,
) -> list[DataFrame]:
    """Compute the deltas to the totals from new orders and status changes.

    New orders are added with any earlier updates applied. Each change then subtracts the order's
    amount from its old status and adds it to the new one.
    """
    # Most updates target recent orders, so the id range filter lets the scan skip older files.
    min_id, max_id = (
        F.lit(bound) for bound in changes.agg(F.min("id"), F.max("id")).first()
    )
    updated_orders = lookup(
        orders.filter(F.col("id").between(min_id, max_id)), changes, "id"
    )
    return [
        _order_contributions(
            _join_last_update(new_orders, applied_updates),
            F.coalesce("last.new_status", "status"),
        ),
        _order_contributions(
            updated_orders, F.coalesce("old_status", "status"), sign=-1
        ),
        _order_contributions(updated_orders, F.col("new_status")),
    ]


def _order_contributions(orders: DataFrame, status: Column, sign: int = 1) -> DataFrame:
    """Return each order's signed contribution to its customer's totals under the given status."""

    def amount_if(condition: Column) -> Column:
        return zero_if_null(F.when(condition, sign * F.col("amount")))

    return orders.select(
        "customer_id",
        *(
            amount_if(status == value).alias(name)
            for name, value in STATUS_TOTALS.items()
        ),
        (amount_if(status == "Paid") - amount_if(F.col("status") == "Paid")).alias(
            "paid_change"
        ),
        F.when(status != F.col("status"), sign).otherwise(0).alias("changed_orders"),
    )


def _sum_by_customer(dfs: Sequence[DataFrame]) -> DataFrame:
    amount_sums = (
        zero_if_null(F.sum(name)).alias(name)
        for name in (*STATUS_TOTALS, "paid_change")
    )
    changed_count = F.sum("changed_orders").alias("changed_orders")
    return union_all(dfs).groupBy("customer_id").agg(*amount_sums, changed_count)
