"""Revenue analytics: monthly totals, order aging, customer statements and the revenue bridge."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithbook.functions.money import zero_if_null, tier, total_where, total_with_status
from kithbook.functions.times import (
    DEFAULT_CLOCK,
    days_before,
    timestamp_literal,
    utc_date,
    utc_month,
)
from kithbook.operators.running import (
    running_count,
    running_total,
    with_running_measures,
)
from kithbook.schema import MONEY_TOTAL, ORDERS
from kithbook.sources.tables import Source, read_table

STATUS_TOTALS = {
    "paid_total": "Paid",
    "pending_total": "Pending",
    "refunded_total": "Refunded",
}


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, buyers and amounts by UTC month. Undated orders get a separate row.

    ``paid_change`` is the month-over-month change; null if the prior calendar month had no orders.
    """
    monthly_df = (
        read_table(spark, source, ORDERS)
        .groupBy(utc_month("created_at").alias("order_month"))
        .agg(
            F.struct(
                F.count("*").alias("order_count"),
                F.count_distinct("customer_id").alias("buyer_count"),
                *(
                    zero_if_null(total_with_status(status)).alias(name)
                    for name, status in STATUS_TOTALS.items()
                ),
            ).alias("figures")
        )
    )
    # Also emit each month's metrics under the next month. A self-join would scan the orders twice.
    month_offset = F.col("months_ahead")
    return (
        monthly_df.select("*", F.explode(F.lit([0, 1])).alias("months_ahead"))
        .filter((month_offset == 0) | F.col("order_month").isNotNull())
        .groupBy(F.add_months("order_month", month_offset).alias("order_month"))
        .agg(
            F.max(F.when(month_offset == 0, F.col("figures"))).alias("own"),
            F.max(F.when(month_offset == 1, F.col("figures.paid_total"))).alias(
                "paid_before"
            ),
        )
        .filter(F.col("own").isNotNull())
        .select(
            "order_month",
            "own.*",
            (F.col("own.paid_total") - F.col("paid_before"))
            .cast(MONEY_TOTAL)
            .alias("paid_change"),
        )
    )


def pending_order_aging(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Sum each customer's pending order amounts, bucketed by age in calendar days."""
    age = F.col("age")
    aging_buckets = {
        "days_to_30": age <= 30,
        "days_31_to_90": age.between(31, 90),
        "days_over_90": age > 90,
        "undated": age.isNull(),
    }
    return (
        read_table(spark, source, ORDERS)
        .filter(F.col("status") == "Pending")
        .withColumn("age", days_before(clock, "created_at"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("pending_count"),
            F.sum("amount").alias("pending_total"),
            *(
                zero_if_null(total_where(in_bucket)).alias(name)
                for name, in_bucket in aging_buckets.items()
            ),
            F.max(age).alias("oldest_days"),
        )
    )


def customer_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Add the customer's running totals and tier to each order, oldest first and undated last."""
    paid_amount = F.when(F.col("status") == "Paid", F.col("amount")).otherwise(0)
    statement_df = with_running_measures(
        read_table(spark, source, ORDERS),
        ["customer_id"],
        [F.isnull("created_at"), "created_at", "id"],
        order_number=running_count(),
        running_total=running_total(F.col("amount")),
        running_paid=running_total(paid_amount),
    )
    return statement_df.select(
        F.col("id").alias("order_id"),
        "customer_id",
        "order_number",
        "created_at",
        "amount",
        "status",
        F.col("running_total").cast(MONEY_TOTAL),
        F.col("running_paid").cast(MONEY_TOTAL),
        tier(F.col("running_total")).alias("tier"),
    )


def revenue_bridge(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Break down the quarter-over-quarter change in paid revenue for each completed UTC quarter.

    Customers are classified as ``new``, ``returning`` (paid again after skipping a quarter),
    ``grown``, ``flat`` or ``shrunk`` (paid in both quarters), or ``lapsed`` (paid in the previous
    quarter but not in this one).
    """
    quarterly_paid_df = (
        read_table(spark, source, ORDERS)
        .filter(F.col("status") == "Paid")
        .groupBy(
            "customer_id", F.trunc(utc_date("created_at"), "quarter").alias("quarter")
        )
        .agg(F.sum("amount").alias("paid"))
        .dropna(subset="quarter")
    )
    # Each window partition has at most one row per quarter, regardless of the number of orders.
    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    prev_paid_quarter = F.lag("quarter").over(customer_window)
    next_paid_quarter = F.lead("quarter").over(customer_window)
    prev_amount = F.when(
        prev_paid_quarter == F.add_months("quarter", -3),
        F.lag("paid").over(customer_window),
    )
    cause = (
        F.when(prev_paid_quarter.isNull(), "new")
        .when(prev_amount.isNull(), "returning")
        .when(F.col("paid") > prev_amount, "grown")
        .when(F.col("paid") == prev_amount, "flat")
        .otherwise("shrunk")
    )

    def build_movement(quarter: Column, cause: Column, change: Column) -> Column:
        return F.struct(
            quarter.alias("quarter"), cause.alias("cause"), change.alias("change")
        )

    next_quarter = F.add_months("quarter", 3)
    current_movement = build_movement(
        F.col("quarter"), cause, F.col("paid") - zero_if_null(prev_amount)
    )
    churn_movement = build_movement(next_quarter, F.lit("lapsed"), -F.col("paid"))
    return (
        quarterly_paid_df.select(
            F.array(
                current_movement,
                F.when(~next_paid_quarter.eqNullSafe(next_quarter), churn_movement),
            ).alias("movements")
        )
        .select(F.inline("movements"))
        .filter(next_quarter <= utc_date(timestamp_literal(clock)))
        .groupBy("quarter", "cause")
        .agg(
            F.count("*").alias("customer_count"),
            zero_if_null(F.sum("change")).alias("paid_change"),
        )
    )
