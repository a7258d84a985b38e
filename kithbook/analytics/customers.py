"""Customer analytics: cohort retention, revenue concentration and RFM scoring."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.times import utc_month
from kithbook.operators.running import (
    running_count,
    running_total,
    with_running_measures,
)
from kithbook.reports.summaries import orders_by_customer
from kithbook.schema import CUSTOMERS, MONEY_TOTAL, ORDERS
from kithbook.sources.tables import Source, read_table, read_tables
from kithbook.sources.workspace import materialize

SCORE_LEVELS = 5


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute buyer count, order total and retention per monthly cohort and month offset."""
    customers, orders = read_tables(spark, source, CUSTOMERS, ORDERS)
    cohort_members_df = customers.filter(F.col("since").isNotNull()).select(
        F.col("id").alias("customer_id"),
        F.trunc("since", "month").alias("cohort_month"),
    )
    cohort_sizes_df = cohort_members_df.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        orders.groupBy("customer_id", utc_month("created_at").alias("order_month"))
        .agg(F.sum("amount").alias("amount"))
        .join(cohort_members_df, "customer_id")
        .withColumn(
            "month_offset", _month_number("order_month") - _month_number("cohort_month")
        )
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("*").alias("buyer_count"), F.sum("amount").alias("order_total"))
        .join(cohort_sizes_df, "cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "buyer_count",
            F.col("order_total").cast(MONEY_TOTAL),
            (F.col("buyer_count") / F.col("cohort_size")).alias("retention"),
        )
    )


def _month_number(date_col: str) -> Column:
    return 12 * F.year(date_col) + F.month(date_col)


def revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank paying customers by descending paid total, with cumulative revenue share and ABC class.

    Class A is the smallest set of customers covering 80% of paid revenue; B extends that to 95%.
    """
    paying_customers_df = materialize(
        orders_by_customer(read_table(spark, source, ORDERS))
        .filter(F.col("paid_total") > 0)
        .select("customer_id", "paid_total")
    )
    paid_total = F.col("paid_total")
    ranked_df = with_running_measures(
        paying_customers_df,
        [],
        [-paid_total, "customer_id"],
        rank=running_count(),
        so_far=running_total(paid_total),
    )
    grand_total = paying_customers_df.agg(F.sum(paid_total)).scalar()
    prior_total_x100 = 100 * (F.col("so_far") - paid_total)
    return ranked_df.select(
        "customer_id",
        paid_total,
        "rank",
        (F.col("so_far").cast("double") / grand_total).alias("share_so_far"),
        F.when(prior_total_x100 < 80 * grand_total, "A")
        .when(prior_total_x100 < 95 * grand_total, "B")
        .otherwise("C")
        .alias("class"),
    )


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each paying customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is the value's quintile among paying customers, based on how many have a strictly
    smaller value, so ties always get the same score.
    """
    paying_customers_df = materialize(
        read_table(spark, source, ORDERS)
        .filter((F.col("status") == "Paid") & F.col("created_at").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("created_at").alias("last_paid_at"),
            F.count("*").alias("paid_count"),
            F.sum("amount").alias("paid_total"),
        )
    )
    measures = {
        "recency_score": F.unix_micros("last_paid_at"),
        "frequency_score": F.col("paid_count"),
        "money_score": F.col("paid_total"),
    }
    upper_bounds = _score_upper_bounds(paying_customers_df, measures)
    return paying_customers_df.withColumns(
        {
            name: sum(
                ((value > bound).cast("int") for bound in upper_bounds.get(name, [])),
                F.lit(1),
            )
            for name, value in measures.items()
        }
    )


def _score_upper_bounds(
    df: DataFrame, measures: dict[str, Column]
) -> dict[str, list[Decimal]]:
    """Return each measure's exact inclusive upper bounds for all scores except the highest."""
    value_counts_df = (
        df.select(*(value.alias(name) for name, value in measures.items()))
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked_df = with_running_measures(
        value_counts_df, ["measure"], ["value"], up_to=running_total(F.col("count"))
    )
    count_below = F.col("up_to") - F.col("count")
    total_count = df.count()
    upper_bounds = [
        F.max(F.when(SCORE_LEVELS * count_below < score * total_count, F.col("value")))
        for score in range(1, SCORE_LEVELS)
    ]
    return dict(ranked_df.groupBy("measure").agg(F.array(*upper_bounds)).collect())
