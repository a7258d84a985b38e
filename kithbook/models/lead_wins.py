"""Predict lead win probability from features available at lead creation time."""

from __future__ import annotations

from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.text import folded
from kithbook.functions.times import MICROS_PER_DAY, timestamp_literal, micros_between
from kithbook.models.linear import WEIGHT_DECIMALS, LinearModel, fit_linear
from kithbook.models.quality import evaluate_classifier
from kithbook.operators.joins import lookup
from kithbook.operators.running import last_seen, running_total, with_running_measures
from kithbook.operators.skew import salted_key
from kithbook.schema import CONTACTS, INTERACTIONS, LEADS
from kithbook.sources.publishing import Draft, read_json, read_output, run_step
from kithbook.sources.tables import Source, read_tables

TEST_START = datetime(2024, 7, 1, tzinfo=UTC)
# Shrinks each lead source's effect toward zero. One unit is equivalent to about four leads.
SOURCE_PRIOR = 4
_INPUT_TABLES = (CONTACTS, INTERACTIONS, LEADS)


def lead_win_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    test_from: datetime = TEST_START,
    contact_weight: int = 20,
) -> DataFrame:
    """Train on closed leads created before ``test_from`` and score all leads.

    Later closed leads form the test set, with the Hot/Warm/Cold ranking as a baseline. Each
    contact's total sample weight is soft-capped at ``contact_weight`` so that a catch-all contact
    cannot dominate the fit.
    """
    is_won = F.col("stage") == "Won"
    split = (
        F.when(~F.col("stage").isin("Won", "Lost"), "open")
        .when(F.col("created_at") >= timestamp_literal(test_from), "test")
        .otherwise("train")
    )

    def build(staging: Draft) -> None:
        leads = staging.materialize(
            _build_leads_as_of_creation(spark, source).withColumn("split", split)
        )
        train_df = leads.filter(F.col("split") == "train")
        train_df = staging.materialize(_add_sample_weights(train_df, contact_weight))
        model = fit_linear(
            train_df, "binomial", is_won, _build_features(), F.col("weight")
        )
        staging.write_json("model", {"regression": asdict(model)})
        effects = staging.write(
            "source_effects", _estimate_source_effects(train_df, model, is_won)
        )

        scored = _add_win_probability(leads, model, effects)
        staging.write("scores", scored.select("lead_id", "split", "win_probability"))
        test_df = scored.filter(F.col("split") == "test")
        baseline_score = F.when(F.col("lead_score") == "Hot", 1).when(
            F.col("lead_score") == "Warm", 0.5
        )
        baseline_auc = evaluate_classifier(
            test_df, is_won, baseline_score.otherwise(0)
        )["roc_auc"]
        metrics = evaluate_classifier(test_df, is_won, F.col("win_probability"))
        metrics |= {
            "roc_auc_of_lead_score": baseline_auc,
            "is_constant": model.is_constant,
        }
        staging.write_json("quality", metrics)

    parameters = {"test_from": test_from, "contact_weight": contact_weight}
    folder = run_step(
        spark, "lead_win_model", source, output, _INPUT_TABLES, build, **parameters
    )
    return read_output(spark, folder, "scores")


def score_leads(spark: SparkSession, source: Source, model_folder: str) -> DataFrame:
    """Score the leads in ``source`` with the model published by :func:`lead_win_model`."""
    model = LinearModel(**read_json(spark, model_folder, "model")["regression"])
    effects = read_output(spark, model_folder, "source_effects")
    scored = _add_win_probability(
        _build_leads_as_of_creation(spark, source), model, effects
    )
    return scored.select("lead_id", "win_probability")


def _build_leads_as_of_creation(spark: SparkSession, source: Source) -> DataFrame:
    """Return leads with contact attributes and interaction stats from strictly before creation."""
    contacts, interactions, leads = read_tables(spark, source, *_INPUT_TABLES)
    lead = F.struct(
        F.col("id").alias("lead_id"),
        "lead_score",
        "stage",
        folded("source").alias("source"),
    )
    lead_events = leads.select(
        "contact_id", "id", F.col("created_at").alias("time"), lead.alias("lead")
    )
    interaction_events = interactions.select(
        "contact_id", "id", F.col("received_at").alias("time"), "channel"
    )
    events = lead_events.unionByName(
        interaction_events.dropna(subset="time"), allowMissingColumns=True
    )
    is_interaction = F.col("lead").isNull()
    history = with_running_measures(
        events,
        ["contact_id"],
        ["time", is_interaction, "id"],
        touches=running_total(is_interaction.cast("int")),
        meetings=running_total(F.col("channel").eqNullSafe("Meeting").cast("int")),
        last_touch_at=last_seen(F.when(is_interaction, F.col("time"))),
    )
    contact_features = contacts.select(
        F.col("id").alias("contact_id"),
        (folded("company") != "self-employed").alias("has_employer"),
        F.col("phone").isNotNull().alias("has_phone"),
    )
    return lookup(
        history.filter(~is_interaction),
        contact_features,
        salted_key(leads, "contact_id"),
        "left",
    ).select(
        "lead.*",
        "contact_id",
        F.col("time").alias("created_at"),
        "touches",
        "meetings",
        "last_touch_at",
        "has_employer",
        "has_phone",
    )


def _add_sample_weights(leads: DataFrame, contact_weight: int) -> DataFrame:
    cap_ratio = F.count("*") / contact_weight
    weights = leads.groupBy("contact_id").agg(
        (F.tanh(cap_ratio) / cap_ratio).alias("weight")
    )
    return lookup(leads, weights, salted_key(leads, "contact_id", spread_by="lead_id"))


def _estimate_source_effects(
    train_df: DataFrame, model: LinearModel, is_won: Column
) -> DataFrame:
    """Estimate each lead source's log-odds offset with one Newton step from the predictions."""
    probability = model.predict(_build_features())
    weight = F.col("weight")
    gradient = F.sum(weight * (is_won.cast("int") - probability))
    curvature = F.sum(weight * probability * (1 - probability)) + SOURCE_PRIOR
    effect = F.round(gradient / curvature, WEIGHT_DECIMALS).alias("effect")
    return train_df.dropna(subset="source").groupBy("source").agg(effect)


def _add_win_probability(
    leads: DataFrame, model: LinearModel, effects: DataFrame
) -> DataFrame:
    with_effects = lookup(
        leads, effects, salted_key(leads, "source", spread_by="lead_id"), "left"
    )
    probability = model.predict(_build_features(), offset=F.zeroifnull("effect"))
    return with_effects.withColumn("win_probability", probability)


def _build_features() -> dict[str, Column]:
    recency_days = micros_between("last_touch_at", "created_at") / MICROS_PER_DAY
    return {
        "is_hot": F.col("lead_score") == "Hot",
        "is_warm": F.col("lead_score") == "Warm",
        "has_employer": F.col("has_employer"),
        "has_phone": F.col("has_phone"),
        # Saturate the counts, since a catch-all contact can have millions of interactions.
        "touches": F.col("touches") / (F.col("touches") + 3),
        "meetings": F.col("meetings") / (F.col("meetings") + 1),
        "touched_lately": F.exp(-recency_days / 30),
    }
