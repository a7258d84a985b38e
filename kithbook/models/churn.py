"""Identify customers who have likely churned, regardless of their recorded status."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.concurrency import run_concurrently
from kithbook.functions.times import (
    DEFAULT_CLOCK,
    days_before,
    timestamp_literal,
    utc_date,
)
from kithbook.models.linear import LinearModel, fit_linear
from kithbook.models.quality import evaluate_classifier
from kithbook.schema import CUSTOMERS, INTERACTIONS, ORDERS
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import Source, read_tables

NUM_FOLDS = 3
_INPUT_TABLES = (CUSTOMERS, ORDERS, INTERACTIONS)


def customer_churn_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Predict each customer's churn probability from their behaviour up to ``clock``.

    Predictions are out-of-fold: customers are split into folds by id, and each fold is scored by a
    model trained on the others. A customer's own status therefore never leaks into their score, and
    an Active customer can get a high churn probability.
    """
    is_churned = F.col("is_churned")

    def build(staging: Draft) -> None:
        customers = staging.materialize(_build_customer_behaviour(spark, source, clock))
        features = _build_features()
        fold = F.pmod(F.hash("customer_id"), F.lit(NUM_FOLDS))

        def fit_fold(held_out_fold: int) -> LinearModel:
            return fit_linear(
                customers.filter(fold != held_out_fold),
                "binomial",
                is_churned,
                features,
            )

        models = run_concurrently(
            spark, [partial(fit_fold, fold_index) for fold_index in range(NUM_FOLDS)]
        )
        probability = F.get(
            F.array(*(model.predict(features) for model in models)), fold
        )
        scores = staging.write(
            "scores",
            customers.select(
                "customer_id", is_churned, probability.alias("churn_probability")
            ),
        )
        staging.write_json("model", {"folds": [asdict(model) for model in models]})
        metrics = evaluate_classifier(scores, is_churned, F.col("churn_probability"))
        is_constant = any(model.is_constant for model in models)
        staging.write_json("quality", metrics | {"is_constant": is_constant})

    output_dir = run_step(
        spark, "customer_churn_model", source, output, _INPUT_TABLES, build, clock=clock
    )
    return read_output(spark, output_dir, "scores")


def _build_customer_behaviour(
    spark: SparkSession, source: Source, clock: datetime
) -> DataFrame:
    customers, orders, interactions = read_tables(spark, source, *_INPUT_TABLES)

    def aggregate_activity(
        events: DataFrame, key: str, time_column: str, alias: str, *extra_aggs: Column
    ) -> DataFrame:
        age_days = days_before(clock, time_column)
        stats = F.struct(
            F.count("*").alias("ever"),
            F.count_if(age_days <= 90).alias("last_quarter"),
            F.count_if(age_days <= 365).alias("last_year"),
            F.min(age_days).alias("quiet_days"),
        )
        observed_events = events.filter(
            F.col(time_column).isNull()
            | (F.col(time_column) <= timestamp_literal(clock))
        )
        return observed_events.groupBy(key).agg(stats.alias(alias), *extra_aggs)

    refunds = F.count_if(F.col("status") == "Refunded").alias("refunds")
    return (
        customers.select(
            F.col("id").alias("customer_id"),
            "contact_id",
            (F.col("status") == "Churned").alias("is_churned"),
            F.datediff(utc_date(timestamp_literal(clock)), "since").alias(
                "tenure_days"
            ),
        )
        .join(
            aggregate_activity(orders, "customer_id", "created_at", "orders", refunds),
            "customer_id",
            "left",
        )
        .join(
            aggregate_activity(interactions, "contact_id", "received_at", "touches"),
            "contact_id",
            "left",
        )
    )


def _build_features() -> dict[str, Column]:
    features = {
        "tenure": F.log1p("tenure_days"),
        "tenure_unknown": F.isnull("tenure_days"),
        "refund_share": F.col("refunds") / (F.col("orders.ever") + 1),
    }
    for activity in ("orders", "touches"):
        features[f"no_{activity}"] = F.isnull(f"{activity}.quiet_days")
        for stat in ("ever", "last_quarter", "last_year", "quiet_days"):
            features[f"{activity}_{stat}"] = F.log1p(f"{activity}.{stat}")
    return features
