"""Reports on lead scores and engagement. Leads with no matching contact are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.operators.latest import newest_first
from kithbook.reports.summaries import LEAD_ACTIVITY, NAMED_LEADS
from kithbook.schema import PROMISING_SCORES
from kithbook.sources.tables import Source


def hot_leads(spark: SparkSession, source: Source, score: str = "Hot") -> DataFrame:
    """Return leads with the given score, at any stage, with their contact details."""
    matching_leads = NAMED_LEADS.read(spark, source).filter(
        F.col("lead_score") == score
    )
    return matching_leads.select("name", "email", "stage", "source")


def lead_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Count interactions per contact name, score and stage, lowest first.

    Each lead contributes all of its contact's interactions, so they are counted twice if the
    contact has two leads with the same score and stage.
    """
    leads = LEAD_ACTIVITY.read(spark, source)
    return _sum_lead_interactions(leads).orderBy(
        "interaction_count", "name", "lead_score", "stage"
    )


def neglected_leads(
    spark: SparkSession, source: Source, scores: Sequence[str] = PROMISING_SCORES
) -> DataFrame:
    """Return the lead overview rows with one of the given scores and no interactions."""
    matching_leads = LEAD_ACTIVITY.read(spark, source).filter(
        F.col("lead_score").isin(*scores)
    )
    return _sum_lead_interactions(matching_leads).filter(
        F.col("interaction_count") == 0
    )


def _sum_lead_interactions(leads: DataFrame) -> DataFrame:
    interaction_count = F.zeroifnull(F.sum("interaction_count")).alias(
        "interaction_count"
    )
    return leads.groupBy("name", "lead_score", "stage").agg(interaction_count)


def lead_interaction_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead with its contact's all-time interaction count.

    Scores are sorted in descending lexicographic order: Warm, Hot, Cold.
    """
    return (
        LEAD_ACTIVITY.read(spark, source)
        .withColumn("n_interactions", F.zeroifnull("interaction_count"))
        .orderBy(F.desc("lead_score"), "id")
        .select("name", "lead_score", "stage", "n_interactions")
    )


def recently_touched_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Return all leads, most recently updated first."""
    return (
        NAMED_LEADS.read(spark, source)
        .orderBy(*newest_first("updated_at"))
        .select("name", "lead_score", "stage", "updated_at")
    )
