"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithbook.functions.times import floor_divide, utc_month
from kithbook.schema import INTERACTIONS, ORDERS
from kithbook.sources.tables import Source, read_table

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REACH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch with this many counters per reportable contact overcounts by less than a
# third of the reporting threshold.
COUNTERS_PER_CONTACT = 8
SKETCHES_PER_MERGE = 1024


def approx_monthly_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct contacts reached per channel, for each UTC month and cumulatively."""
    cumulative_window = Window.partitionBy("channel").orderBy("activity_month")
    return (
        read_table(spark, source, INTERACTIONS)
        .filter(F.col("received_at").isNotNull())
        .groupBy(utc_month("received_at").alias("activity_month"), "channel")
        .agg(
            F.count("*").alias("interaction_count"),
            F.hll_sketch_agg("contact_id", REACH_PRECISION).alias("sketch"),
        )
        .withColumns(
            {
                "reach": F.hll_sketch_estimate("sketch"),
                "reach_to_date": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(cumulative_window)
                ),
            }
        )
        .drop("sketch")
    )


def approx_order_amount_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate order amount percentiles per status. Unlike a mean, they are robust to outliers."""
    quantiles = F.percentile_approx(
        "amount", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    amount_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        read_table(spark, source, ORDERS)
        .groupBy("status")
        .agg(F.count("*").alias("order_count"), quantiles.alias("quantiles"))
        .select(
            "status",
            "order_count",
            F.explode(amount_by_percentile).alias("pct", "amount"),
        )
        .select("status", "pct", "order_count", "amount")
    )


def approx_busiest_contacts(
    spark: SparkSession, source: Source, k: int = 1000
) -> DataFrame:
    """Find heavy hitters: contacts with at least ``1/k`` of interactions, e.g. catch-all records.

    There are no false negatives, because the sketch never undercounts, but contacts somewhat below
    the threshold may be included. Sketches are merged in two stages so no task reads all of them.
    """
    num_counters = F.lit(COUNTERS_PER_CONTACT * k)
    max_results = F.lit(2 * k)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("contact_id"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_contacts = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_results
    )
    return (
        read_table(spark, source, INTERACTIONS)
        .withColumn("merge", floor_divide(F.spark_partition_id(), SKETCHES_PER_MERGE))
        .groupBy("merge")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("total_count"))
        # Group by a constant so that empty input yields no rows instead of an invalid sketch.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total_count").alias("total_count"))
        .select(
            F.inline(top_contacts).alias("contact_id", "estimated_count"), "total_count"
        )
        .filter(F.col("estimated_count") * k >= F.col("total_count"))
    )
