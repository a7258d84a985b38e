"""Export each customer's orders and totals as paginated, ready-to-serve JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.times import floor_divide
from kithbook.operators.joins import lookup, filter_parents_without_children
from kithbook.operators.running import running_count, with_running_measures
from kithbook.operators.skew import salted_key
from kithbook.reports.summaries import customer_details, orders_by_customer
from kithbook.schema import CONTACTS, CUSTOMERS, ORDERS
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import Source, read_tables

PAGE_SCHEMA = (
    "customer_id bigint, page_number bigint, page_count bigint, name string, "
    "order_ids array<bigint>, order_count bigint, total_amount decimal(20,2), "
    "paid_total decimal(20,2), pending_total decimal(20,2), orders array<struct<id: bigint, "
    "description: string, amount: decimal(10,2), status: string, created_at: timestamp>>"
)
_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_INPUT_TABLES = (CONTACTS, CUSTOMERS, ORDERS)


def publish_portal_pages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    page_size: int = 20,
    pages_per_file: int = 10_000,
) -> DataFrame:
    """Publish one JSON document per page of each customer's orders, newest first.

    A customer without orders gets one empty page. The files are sorted by customer and indexed, so
    :func:`fetch_pages` reads only one or two. Returns the pages without their nested orders.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one order")

    def build(staging: Draft) -> None:
        pages_df = staging.materialize(
            _build_pages(*read_tables(spark, source, *_INPUT_TABLES), page_size)
        )
        writer = pages_df.orderBy("customer_id", "page_number").write
        writer.options(**_JSON_OPTIONS, maxRecordsPerFile=pages_per_file).json(
            f"{staging.path}/pages"
        )
        pages_by_file = _read_pages(spark, [f"{staging.path}/pages"]).groupBy(
            "_metadata.file_name"
        )
        min_id = F.min("customer_id").alias("first")
        max_id = F.max("customer_id").alias("last")
        staging.write("index", pages_by_file.agg(min_id, max_id))

    parameters = {"page_size": page_size, "pages_per_file": pages_per_file}
    folder = run_step(
        spark,
        "publish_portal_pages",
        source,
        output,
        _INPUT_TABLES,
        build,
        **parameters,
    )
    return _read_pages(spark, [f"{folder}/pages"]).drop("orders")


def fetch_pages(spark: SparkSession, folder: str, customer_id: int) -> DataFrame:
    """One customer's documents from the folder that :func:`publish_portal_pages` published."""
    in_range = F.lit(customer_id).between(F.col("first"), F.col("last"))
    index_rows = read_output(spark, folder, "index").filter(in_range).collect()
    pages_df = _read_pages(
        spark, [f"{folder}/pages/{row.file_name}" for row in index_rows]
    )
    return pages_df.filter(F.col("customer_id") == customer_id)


def _read_pages(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (
        spark.read.schema(PAGE_SCHEMA)
        .options(**_JSON_OPTIONS, mode="FAILFAST")
        .json(paths)
    )


def _build_pages(
    contacts_df: DataFrame,
    customers_df: DataFrame,
    orders_df: DataFrame,
    page_size: int,
) -> DataFrame:
    # Sorting ascending on the bitwise NOT orders by timestamp and id descending, with nulls first.
    newest_first = [F.bitwise_not(F.unix_micros("created_at")), F.bitwise_not("id")]
    order_struct = F.struct(
        "id", "description", "amount", "status", "created_at"
    ).alias("order")
    order_pages_df = (
        with_running_measures(
            orders_df, ["customer_id"], newest_first, place=running_count()
        )
        .groupBy(
            "customer_id",
            floor_divide(F.col("place") + page_size - 1, page_size).alias(
                "page_number"
            ),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", order_struct)))[
                "order"
            ].alias("orders")
        )
    )
    empty_pages_df = filter_parents_without_children(
        customers_df, orders_df, "customer_id"
    ).select("id", F.lit(1), F.array())
    accounts_df = customer_details(customers_df, contacts_df).join(
        orders_by_customer(orders_df), "customer_id", "left"
    )
    join_key = salted_key(orders_df, "customer_id", spread_by="page_number")
    page_count = floor_divide(F.col("order_count") + page_size - 1, page_size)
    return lookup(order_pages_df.union(empty_pages_df), accounts_df, join_key).select(
        "customer_id",
        "page_number",
        F.coalesce(page_count, F.lit(1)).alias("page_count"),
        "name",
        F.col("orders.id").alias("order_ids"),
        F.zeroifnull("order_count").alias("order_count"),
        *("total_amount", "paid_total", "pending_total", "orders"),
    )
