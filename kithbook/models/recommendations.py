"""Recommend services based on co-purchases by similar customers.

A service's *cohort* (the ``circle`` column) is the set of customers who have it among their most
ordered services. Each cohort's purchases are ranked, and a customer's recommendations come from the
cohort of its top service. Each purchase is therefore paired with only a few services, which avoids
an all-pairs join for large customers. Only co-purchases are used, not text similarity.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithbook.functions.text import folded
from kithbook.functions.times import timestamp_literal
from kithbook.operators.joins import JoinKey, lookup
from kithbook.operators.running import running_count, with_running_measures
from kithbook.operators.skew import salted_key
from kithbook.schema import ORDERS
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import Source, read_table

CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)
# Cohort of all customers. Its best sellers fill unused slots and are the evaluation baseline.
_GLOBAL_COHORT = ""


def service_recommendations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cut: datetime = CUTOFF,
    slots: int = 5,
    favourites: int = 3,
) -> DataFrame:
    """Recommend the top unpurchased services for each customer with an order before ``cut``.

    Each customer belongs to the cohorts of its top ``favourites`` services. Later orders are used
    only for evaluation: the published metrics count hits for the recommendations and for a
    best-seller baseline.
    """

    def build(staging: Draft) -> None:
        orders = read_table(spark, source, ORDERS)
        history = staging.materialize(
            _count_purchases(
                orders.filter(F.col("created_at") < timestamp_literal(cut))
            )
        )
        cohorts = staging.materialize(_assign_cohorts(history, favourites))
        rankings = _rank_services(staging.materialize(_count_buyers(history, cohorts)))
        recommendations = staging.materialize(
            _recommend_unpurchased_services(history, cohorts, rankings, slots)
        )
        exploded = recommendations.select(
            "customer_id", F.posexplode("suggested").alias("slot", "service")
        )
        staging.write("recommendations", exploded.withColumn("slot", F.col("slot") + 1))
        holdout = _count_purchases(
            orders.filter(F.col("created_at") >= timestamp_literal(cut))
        )
        staging.write_json("quality", _compute_hit_metrics(recommendations, holdout))

    parameters = {"cut": cut, "slots": slots, "favourites": favourites}
    folder = run_step(
        spark, "service_recommendations", source, output, [ORDERS], build, **parameters
    )
    return read_output(spark, folder, "recommendations")


def _count_purchases(orders: DataFrame) -> DataFrame:
    """Count ``orders`` per customer and ``service`` (the normalised order description)."""
    return (
        orders.filter(F.trim("description") != "")
        .groupBy("customer_id", folded("description").alias("service"))
        .agg(F.count("*").alias("orders"))
    )


def _assign_cohorts(history: DataFrame, max_cohorts: int) -> DataFrame:
    """Collect each customer's most ordered services as ``circles``; break ties by popularity."""
    buyer_counts = history.groupBy("service").agg(F.count("*").alias("buyers"))
    sort_keys = (F.desc("orders"), F.desc("buyers"), "service")
    window = Window.partitionBy("customer_id").orderBy(*sort_keys)
    return (
        lookup(
            history,
            buyer_counts,
            salted_key(history, "service", spread_by="customer_id"),
        )
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= max_cohorts)
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "service")))["service"].alias(
                "circles"
            )
        )
    )


def _explode_by_cohort(
    df: DataFrame, cohorts: DataFrame, customer_key: JoinKey
) -> DataFrame:
    """Repeat each row once per cohort of its customer, including the global cohort."""
    cohort = F.explode(F.array_append("circles", _GLOBAL_COHORT))
    return (
        lookup(df, cohorts, customer_key).withColumn("circle", cohort).drop("circles")
    )


def _count_buyers(history: DataFrame, cohorts: DataFrame) -> DataFrame:
    customer_key = salted_key(history, "customer_id", spread_by="service")
    return (
        _explode_by_cohort(history, cohorts, customer_key)
        .groupBy("circle", "service")
        .count()
    )


def _rank_services(counts: DataFrame) -> DataFrame:
    return with_running_measures(
        counts, ["circle"], [-F.col("count"), "service"], rank=running_count()
    )


def _generate_candidate_ranks(history: DataFrame, slots: int) -> DataFrame:
    """Generate ranks 1 to n + ``slots`` for each customer with n purchased services.

    This range always covers the customer's top ``slots`` unpurchased services.
    """
    numbered = with_running_measures(
        history, ["customer_id"], ["service"], number=running_count()
    )
    last_rank = F.col("number") + slots
    first_rank = F.when(F.col("number") == 1, 1).otherwise(last_rank)
    return numbered.select(
        "customer_id", F.explode(F.sequence(first_rank, last_rank)).alias("rank")
    )


def _recommend_unpurchased_services(
    history: DataFrame, cohorts: DataFrame, rankings: DataFrame, slots: int
) -> DataFrame:
    """Return ``suggested`` and ``best_sellers`` arrays of unpurchased services per customer."""
    primary_cohorts = cohorts.withColumn("circles", F.slice("circles", 1, 1))
    customer_key = salted_key(history, "customer_id", spread_by="rank")
    candidates = _explode_by_cohort(
        _generate_candidate_ranks(history, slots), primary_cohorts, customer_key
    )
    position = F.row_number().over(
        Window.partitionBy("customer_id", "circle").orderBy("rank")
    )
    top_candidates = (
        lookup(
            candidates,
            rankings,
            ["circle", salted_key(candidates, "rank", spread_by="customer_id")],
        )
        .join(history, ["customer_id", "service"], "left_anti")
        .withColumn("place", position)
        .filter(F.col("place") <= slots)
    )

    def collect_ranked_services(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("place", "service")))
        )["service"]

    cohort_services = collect_ranked_services(F.col("circle") != _GLOBAL_COHORT)
    best_sellers = collect_ranked_services(F.col("circle") == _GLOBAL_COHORT)
    return top_candidates.groupBy("customer_id").agg(
        F.slice(F.array_union(cohort_services, best_sellers), 1, slots).alias(
            "suggested"
        ),
        best_sellers.alias("best_sellers"),
    )


def _compute_hit_metrics(recommendations: DataFrame, holdout: DataFrame) -> dict:
    metrics = lookup(holdout, recommendations, "customer_id").agg(
        F.count_if(F.array_contains("suggested", F.col("service"))).alias("hits"),
        F.count_if(F.array_contains("best_sellers", F.col("service"))).alias(
            "best_seller_hits"
        ),
    )
    return metrics.first().asDict()
