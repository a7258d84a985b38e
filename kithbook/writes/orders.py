"""Load new orders and record payments and refunds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import amount_fault, parse_amount
from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.operators.joins import lookup
from kithbook.quality.rules import build_table_checks
from kithbook.reports.summaries import customer_details
from kithbook.schema import CONTACTS, CUSTOMERS, ORDER_IMPORTS, ORDER_UPDATES, ORDERS
from kithbook.sources.tables import Source
from kithbook.writes.loading import Load, run_load
from kithbook.writes.rows import default_where_null
from kithbook.writes.updating import UpdateSpec, run_update
from kithbook.writes.verdicts import (
    Validator,
    salt_feed_key,
    judge,
    enforce_atomic_batches,
)


def judge_order_imports(
    lines: DataFrame,
    customers: DataFrame,
    contacts: DataFrame,
    judge: Validator = judge,
) -> DataFrame:
    """Resolve each email to its ``customer_id`` and reject any batch with an invalid line."""
    customer_lookup = customer_details(customers, contacts).select(
        "email", "customer_id"
    )
    checks = {
        **build_table_checks(ORDER_IMPORTS),
        "not_a_customer": F.col("email").isNotNull() & F.col("customer_id").isNull(),
        "bad_amount": amount_fault(F.col("amount")).isNotNull(),
    }
    resolved_df = lookup(lines, customer_lookup, salt_feed_key(lines, "email"), "left")
    return enforce_atomic_batches(judge(resolved_df, checks), lines)


def _build_orders(lines: DataFrame, clock: datetime) -> DataFrame:
    parsed_df = lines.withColumn("amount", parse_amount(F.col("amount")))
    return default_where_null(parsed_df, ORDERS.field("status"), clock)


ORDER_LOAD = Load(
    name="insert_orders_by_email",
    feed=ORDER_IMPORTS,
    table=ORDERS,
    lookups=(CUSTOMERS, CONTACTS),
    order=("line_id",),
    judge=judge_order_imports,
    convert=_build_orders,
)


def insert_orders_by_email(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    cluster: bool = False,
) -> DataFrame:
    """Append valid order import batches and return the inserted orders.

    Set ``cluster`` to cluster the output table by customer, at the cost of a sort.
    """
    return run_load(spark, ORDER_LOAD, source, output, clock, cluster)


STATUS_UPDATE = UpdateSpec(
    name="update_order_status",
    feed=ORDER_UPDATES,
    table=ORDERS,
    column="status",
    target="order_id",
    key="id",
)


def update_order_status(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    cluster: bool = False,
) -> DataFrame:
    """Apply each order's latest valid status update and return the updated table.

    Set ``cluster`` to cluster the output table by customer, at the cost of a sort.
    """
    return run_update(spark, STATUS_UPDATE, source, output, clock, cluster)
