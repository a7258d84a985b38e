"""Forecast each customer's spend for the next quarter.

The forecast is the predicted order count times the average order value. The count starts from the
customer's historical order rate, adjusted for activity trends by a Poisson regression trained on
snapshots at earlier cutoffs. The customer's average order value is shrunk toward the global mean.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import zero_if_null, total_where
from kithbook.functions.times import (
    MICROS_PER_DAY,
    timestamp_literal,
    micros_between,
    shift_months,
)
from kithbook.models.linear import LinearModel, fit_linear
from kithbook.schema import ORDERS
from kithbook.sources.publishing import Draft, read_json, read_output, run_step
from kithbook.sources.tables import Source, read_table

CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)
TRAINING_QUARTERS = 3
QUARTER_DAYS = 91
# Time constants for the two decayed order counts: the age in days at which weight falls to 1/e.
SHORT_MEMORY, LONG_MEMORY = 120, 365
# Quarterly order count at which the previous quarter and the long-term rate have equal weight.
STEADY_ORDERS = 30
# Order count at which a customer's average order value and the global mean have equal weight.
BASKET_ORDERS = 20


def customer_spend_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cut: datetime = CUTOFF,
    customer_weight: int = 30,
) -> DataFrame:
    """Forecast spend for the quarter starting at ``cut``, with its actual and prior-quarter totals.

    Data at or after the cutoff never affects the forecast. The published metrics compare its error
    with a naive baseline that repeats the previous quarter. Sample weights are soft-capped at
    ``customer_weight`` orders per quarter so that one large customer cannot dominate the fit.
    """

    def build(staging: Draft) -> None:
        orders = read_table(spark, source, ORDERS)
        snapshots = staging.materialize(
            _build_customer_snapshots(orders, cut, TRAINING_QUARTERS)
        )
        current_snapshot = snapshots.filter(F.col("quarters_back") == 0)
        # Fitting count / rate, weighted by rate, is equivalent to a Poisson model with exposure.
        model = fit_linear(
            snapshots.filter(F.col("quarters_back") > 0),
            "poisson",
            F.col("actual_orders") / _quarterly_order_rate(),
            _build_features(),
            weight=customer_weight * F.tanh(_quarterly_order_rate() / customer_weight),
        )
        avg_order_value = current_snapshot.agg(
            F.try_divide(F.sum("total"), F.sum("orders"))
        ).first()[0]
        model_params = {
            "regression": asdict(model),
            "usual_basket": float(avg_order_value or 0),
        }
        staging.write_json("model", model_params)
        forecast = current_snapshot.select(
            "customer_id", "previous_total", "actual_total", _predict(model_params)
        )
        metrics = _compute_error_metrics(staging.write("forecast", forecast))
        staging.write_json("quality", metrics | {"is_constant": model.is_constant})

    parameters = {"cut": cut, "customer_weight": customer_weight}
    folder = run_step(
        spark, "customer_spend_forecast", source, output, [ORDERS], build, **parameters
    )
    return read_output(spark, folder, "forecast")


def forecast_spend(
    spark: SparkSession, source: Source, model_folder: str, cut: datetime
) -> DataFrame:
    """Forecast from any cut with the model that :func:`customer_spend_forecast` published."""
    current_snapshot = _build_customer_snapshots(
        read_table(spark, source, ORDERS), cut, earlier_cuts=0
    )
    return current_snapshot.select(
        "customer_id", _predict(read_json(spark, model_folder, "model"))
    )


def _build_customer_snapshots(
    orders: DataFrame, cut: datetime, earlier_cuts: int
) -> DataFrame:
    """Build customer snapshots at ``cut`` and earlier quarterly cutoffs in one aggregation."""
    time = F.col("created_at")

    def build_snapshot(quarters_back: int) -> Column:
        start, cutoff, end = (
            timestamp_literal(shift_months(cut, 3 * (q - quarters_back)))
            for q in (-1, 0, 1)
        )
        age_days = F.when(time < cutoff, micros_between(time, cutoff) / MICROS_PER_DAY)
        in_previous = (time >= start) & (time < cutoff)
        in_next = (time >= cutoff) & (time < end)
        return F.struct(
            F.lit(quarters_back).alias("quarters_back"),
            F.count(age_days).alias("orders"),
            total_where(time < cutoff).alias("total"),
            F.min(age_days).alias("quiet_days"),
            F.max(age_days).alias("tenure_days"),
            F.round(F.sum(F.exp(-age_days / SHORT_MEMORY)), 6).alias("short_count"),
            F.round(F.sum(F.exp(-age_days / LONG_MEMORY)), 6).alias("long_count"),
            F.count_if(in_previous).alias("previous_orders"),
            zero_if_null(total_where(in_previous)).alias("previous_total"),
            F.count_if(in_next).alias("actual_orders"),
            zero_if_null(total_where(in_next)).alias("actual_total"),
        )

    return (
        orders.groupBy("customer_id")
        .agg(F.array(*map(build_snapshot, range(earlier_cuts + 1))).alias("views"))
        .select("customer_id", F.inline("views"))
        .filter(F.col("orders") > 0)
    )


def _history_weight() -> Column:
    return F.col("previous_orders") / (F.col("previous_orders") + STEADY_ORDERS)


def _quarterly_order_rate() -> Column:
    """Estimate orders per quarter, adding one order and quarter to smooth new customers' rates."""
    decayed_days = LONG_MEMORY * (1 - F.exp(-F.col("tenure_days") / LONG_MEMORY))
    long_term_rate = (
        QUARTER_DAYS * (F.col("long_count") + 1) / (decayed_days + QUARTER_DAYS)
    )
    return (
        _history_weight() * F.col("previous_orders")
        + (1 - _history_weight()) * long_term_rate
    )


def _build_features() -> dict[str, Column]:
    features = {
        "momentum": F.log((F.col("short_count") + 0.1) / (F.col("long_count") + 0.1)),
        "quiet": F.log1p("quiet_days"),
        "missed_orders": F.log1p(
            F.col("quiet_days") * _quarterly_order_rate() / QUARTER_DAYS
        ),
        "tenure": F.log1p("tenure_days"),
        "one_off": 1 / F.col("orders"),
    }
    weight = _history_weight()
    return {"steady": weight} | {
        name: (1 - weight) * feature for name, feature in features.items()
    }


def _predict(model_params: dict) -> Column:
    predicted_orders = _quarterly_order_rate() * LinearModel(
        **model_params["regression"]
    ).predict(_build_features())
    smoothed_total = (
        F.col("total").cast("double") + BASKET_ORDERS * model_params["usual_basket"]
    )
    avg_order_value = F.greatest(
        smoothed_total / (F.col("orders") + BASKET_ORDERS), F.lit(0.0)
    )
    return F.round(predicted_orders * avg_order_value, 2).alias("predicted_total")


def _compute_error_metrics(forecast: DataFrame) -> dict:
    actual = F.col("actual_total").cast("double")
    metrics = forecast.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col("predicted_total") - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("previous_total") - actual)).alias(
            "error_of_previous_quarter"
        ),
        F.sum("predicted_total").alias("predicted_sum"),
        F.sum(actual).alias("actual_sum"),
    )
    return metrics.first().asDict()
