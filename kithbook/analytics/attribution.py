"""Last-touch and multi-touch attribution of orders to preceding interactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import round_to_cents
from kithbook.functions.times import to_micros, micros_between
from kithbook.operators.asof import with_nearest_event
from kithbook.operators.joins import lookup
from kithbook.operators.running import running_total, with_running_measures
from kithbook.operators.skew import salted_key
from kithbook.reports.summaries import customer_contacts
from kithbook.schema import CHANNELS, CUSTOMERS, INTERACTIONS, MONEY, ORDERS
from kithbook.sources.tables import Source, read_table, read_tables
from kithbook.sources.workspace import materialize

ATTRIBUTION_LOOKBACK = timedelta(hours=720)


def _orders_with_contact_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return every order with its customer's ``contact_id``, or null if unknown."""
    customers, orders = read_tables(spark, source, CUSTOMERS, ORDERS)
    joined_df = lookup(
        orders, customer_contacts(customers), salted_key(orders, "customer_id"), "left"
    )
    order_id = F.col("id").alias("order_id")
    return materialize(
        joined_df.select(order_id, "customer_id", "contact_id", "amount", "created_at")
    )


def order_last_touch(
    spark: SparkSession, source: Source, look_back: timedelta = ATTRIBUTION_LOOKBACK
) -> DataFrame:
    """Attribute each order to the buyer's latest prior interaction within ``look_back``, if any."""
    attributed_df = with_nearest_event(
        _orders_with_contact_ids(spark, source),
        read_table(spark, source, INTERACTIONS).drop("notes"),
        on="contact_id",
        row_time="created_at",
        event_time="received_at",
        direction="before",
    )
    is_within_lookback = micros_between("event.received_at", "created_at") <= to_micros(
        look_back
    )
    last_touch = F.when(is_within_lookback, F.col("event"))
    return attributed_df.select(
        "order_id",
        "customer_id",
        "amount",
        last_touch["id"].alias("interaction_id"),
        last_touch["channel"].alias("channel"),
        last_touch["received_at"].alias("touched_at"),
    )


def order_channel_credit(
    spark: SparkSession, source: Source, look_back: timedelta = ATTRIBUTION_LOOKBACK
) -> DataFrame:
    """Allocate each order's amount across channels by their touch counts within ``look_back``.

    Unlike last-touch attribution, this also credits assisting channels. Allocations are whole
    cents that sum to the order amount. Only channels in ``CHANNELS`` are eligible, and an order
    with no touch on any of them produces no rows.
    """
    touch_counts_df = _cumulative_touch_counts(
        _orders_with_contact_ids(spark, source),
        read_table(spark, source, INTERACTIONS),
        look_back,
    )
    cum_counts = [F.lit(0), *(F.col(channel) for channel in CHANNELS)]
    # Round cumulative credits rather than individual ones, so allocations sum to the exact amount.
    cum_credits = [
        round_to_cents(F.try_divide(F.col("amount") * count, cum_counts[-1]))
        for count in cum_counts
    ]
    allocations = [
        F.struct(
            F.lit(channel).alias("channel"),
            (cum_counts[i + 1] - cum_counts[i]).alias("touch_count"),
            (cum_credits[i + 1] - cum_credits[i]).cast(MONEY).alias("credited_amount"),
        )
        for i, channel in enumerate(CHANNELS)
    ]
    return touch_counts_df.select("order_id", F.inline(F.array(*allocations))).filter(
        F.col("touch_count") > 0
    )


def _cumulative_touch_counts(
    orders: DataFrame, interactions: DataFrame, look_back: timedelta
) -> DataFrame:
    """Count the buyer's touches in each order's lookback window, cumulative in ``CHANNELS`` order.

    Avoids joining orders to touches by taking the difference between the buyer's running counts
    at the start and end of the window.
    """
    # On equal timestamps, window starts (-1) sort before touches (0), and window ends (1) after.
    boundary_sign = F.col("end")
    boundary_time = F.unix_micros("created_at") - F.when(
        boundary_sign < 0, to_micros(look_back)
    ).otherwise(0)
    boundaries_df = (
        orders.dropna(subset=["contact_id", "created_at"])
        .withColumn("end", F.explode(F.lit([-1, 1])))
        .select(
            "contact_id",
            boundary_time.alias("time"),
            boundary_sign,
            F.col("order_id").alias("id"),
            "amount",
        )
    )
    touches_df = (
        interactions.filter(F.col("channel").isin(*CHANNELS))
        .select(
            "contact_id", F.unix_micros("received_at").alias("time"), "id", "channel"
        )
        .withColumn("end", F.lit(0))
    )
    running_counts = {
        channel: running_total(
            F.when(F.col("channel").isin(*CHANNELS[:prefix_len]), 1).otherwise(0)
        )
        for prefix_len, channel in enumerate(CHANNELS, 1)
    }
    events_df = boundaries_df.unionByName(touches_df, allowMissingColumns=True)
    return (
        with_running_measures(
            events_df, ["contact_id"], ["time", "end", "id"], **running_counts
        )
        .filter(boundary_sign != 0)
        .groupBy(F.col("id").alias("order_id"), "amount")
        .agg(
            *(
                F.sum(boundary_sign * F.col(channel)).alias(channel)
                for channel in CHANNELS
            )
        )
    )
