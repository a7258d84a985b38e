"""Lead analytics: conversion by source, first response time and time to close."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithbook.functions.text import folded
from kithbook.functions.times import (
    DEFAULT_CLOCK,
    MICROS_PER_SECOND,
    floor_divide,
    timestamp_literal,
    micros_between,
    utc_date,
)
from kithbook.operators.asof import with_nearest_event
from kithbook.operators.joins import lookup
from kithbook.operators.skew import salted_key
from kithbook.reports.summaries import activity_by_contact, contact_details
from kithbook.schema import CONTACTS, INTERACTIONS, LEADS
from kithbook.sources.tables import Source, read_table, read_tables


def lead_source_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute win rates by source and score, by source, and overall. Rates exclude open leads."""
    won_count, lost_count = (
        F.count_if(F.col("stage") == stage) for stage in ("Won", "Lost")
    )
    metrics = {
        "lead_count": F.count("stage"),
        "won_count": won_count,
        "lost_count": lost_count,
        "open_count": F.count("stage") - won_count - lost_count,
        "win_rate": F.try_divide(won_count, won_count + lost_count),
    }
    grain = F.when(F.grouping_id() == 0, "detail").when(F.grouping_id() == 1, "source")
    # A rollup of empty input has no grand total. A dummy row that no metric counts guarantees one.
    leads = read_table(spark, source, LEADS).unionByName(
        spark.range(1), allowMissingColumns=True
    )
    return (
        leads.withColumn("source_key", F.coalesce(folded("source"), F.lit("unknown")))
        .rollup("source_key", "lead_score")
        .agg(
            grain.otherwise("total").alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .filter((F.col("lead_count") > 0) | (F.col("grain") == "total"))
        .select("grain", "source_key", "lead_score", *metrics)
    )


def leads_silent_since_creation(spark: SparkSession, source: Source) -> DataFrame:
    """Return timestamped leads whose contact has had no interaction since the lead was created."""
    contacts, interactions, leads = read_tables(
        spark, source, CONTACTS, INTERACTIONS, LEADS
    )
    contact_activity_df = contact_details(contacts).join(
        activity_by_contact(interactions), "contact_id", "left"
    )
    last_interaction_at = F.col("last_interaction_at")
    return (
        lookup(
            leads.filter(F.col("created_at").isNotNull()),
            contact_activity_df,
            salted_key(leads, "contact_id"),
        )
        .filter(
            last_interaction_at.isNull() | (last_interaction_at < F.col("created_at"))
        )
        .select(
            F.col("id").alias("lead_id"),
            "name",
            "lead_score",
            "stage",
            "created_at",
            last_interaction_at,
        )
    )


def lead_first_response(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead with its first interaction since creation, if any, and the response time."""
    interactions, leads = read_tables(spark, source, INTERACTIONS, LEADS)
    first_response_df = with_nearest_event(
        leads.select("id", "contact_id", "lead_score", "created_at"),
        interactions.drop("notes"),
        on="contact_id",
        row_time="created_at",
        event_time="received_at",
        direction="after",
    )
    wait_micros = micros_between("created_at", "event.received_at")
    return first_response_df.select(
        F.col("id").alias("lead_id"),
        "contact_id",
        "lead_score",
        F.col("event.id").alias("interaction_id"),
        "event.channel",
        floor_divide(wait_micros, MICROS_PER_SECOND).alias("wait_seconds"),
    )


def lead_closing_curve(
    spark: SparkSession, source: Source, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Estimate the cumulative incidence of won and lost leads by score and age in days.

    Averaging only closed leads would underestimate time to close, since slow leads are still open.
    This uses the Aalen-Johansen estimator instead, with open leads right-censored at ``clock``.
    A closed lead is assumed to have closed at its last update.
    """
    stage = F.col("stage")
    end_time = F.when(stage.isin("Won", "Lost"), F.col("updated_at")).otherwise(
        timestamp_literal(clock)
    )
    counts_by_age_df = (
        read_table(spark, source, LEADS)
        .withColumn("age_days", F.datediff(utc_date(end_time), utc_date("created_at")))
        .filter(F.col("age_days") >= 0)
        .groupBy("lead_score", "age_days")
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(stage == "Won").alias("won_count"),
            F.count_if(stage == "Lost").alias("lost_count"),
        )
    )
    # Each window partition has at most one row per day, regardless of the number of leads.
    cumulative_window = Window.partitionBy("lead_score").orderBy("age_days")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    at_risk_count = F.sum("leaving").over(
        Window.partitionBy("lead_score").orderBy(F.desc("age_days"))
    )
    won_hazard, lost_hazard = (
        F.col(count_col) / F.col("watched_count")
        for count_col in ("won_count", "lost_count")
    )
    return (
        counts_by_age_df.withColumn("watched_count", at_risk_count)
        .withColumn(
            "still_open",
            F.coalesce(
                F.product(1 - won_hazard - lost_hazard).over(preceding_window),
                F.lit(1.0),
            ),
        )
        .select(
            "lead_score",
            "age_days",
            "watched_count",
            "won_count",
            "lost_count",
            F.sum(F.col("still_open") * won_hazard)
            .over(cumulative_window)
            .alias("won_share"),
            F.sum(F.col("still_open") * lost_hazard)
            .over(cumulative_window)
            .alias("lost_share"),
        )
    )
