"""Lead stage transition statistics and win probabilities for open leads."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithbook.functions.times import MICROS_PER_HOUR, micros_between
from kithbook.operators.running import previous_row, with_running_measures
from kithbook.schema import LEADS, OPEN_STAGES, STAGE_MOVES, STAGES
from kithbook.sources.tables import Source, read_table
from kithbook.sources.workspace import materialize


def stage_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, share and mean duration of each stage-to-stage transition.

    Each contact's valid moves are ordered by ``move_id``. Timestamps come from the producers and
    may be null or out of order; those transitions are counted but excluded from ``mean_hours``.
    """
    hours = micros_between("before.moved_at", "moved_at") / MICROS_PER_HOUR
    outgoing_count = F.sum("move_count").over(Window.partitionBy("from_stage"))
    return (
        _valid_transitions(read_table(spark, source, STAGE_MOVES))
        .groupBy(
            F.col("before.stage").alias("from_stage"), F.col("stage").alias("to_stage")
        )
        .agg(
            F.count("*").alias("move_count"),
            F.avg(F.when(hours >= 0, hours)).alias("mean_hours"),
        )
        .withColumn("share", F.col("move_count") / outgoing_count)
        .select("from_stage", "to_stage", "move_count", "share", "mean_hours")
    )


def _valid_transitions(moves: DataFrame) -> DataFrame:
    """Return the deduplicated valid moves that have a previous move, attached as ``before``."""
    valid_moves = moves.filter(
        F.col("contact_id").isNotNull() & F.col("stage").isin(*STAGES)
    )
    deduplicated = materialize(valid_moves.distinct())
    previous_move = previous_row("stage", "moved_at")
    return with_running_measures(
        deduplicated, ["contact_id"], ["move_id"], before=previous_move
    ).dropna(subset="before")


def stage_win_probability(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the win probability and expected number of wins for each open stage.

    Leads are modelled as a Markov chain with Won and Lost as absorbing states. The transition
    probabilities are the observed shares, so at most 25 rows are collected to the driver.
    """
    transitions = stage_transitions(spark, source).select(
        "from_stage", "to_stage", "share"
    )
    win_probs = solve_win_probabilities(
        {(src, dst): share for src, dst, share in transitions.collect()}
    )
    stage_forecasts = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(win_probs[stage]).alias("win_probability"),
            F.count_if(F.col("stage") == stage).alias("open_leads"),
        )
        for stage in OPEN_STAGES
    ]
    return (
        read_table(spark, source, LEADS)
        .agg(F.array(*stage_forecasts).alias("outlook"))
        .select(F.inline("outlook"))
        .withColumn("expected_wins", F.col("open_leads") * F.col("win_probability"))
    )


def solve_win_probabilities(
    shares: Mapping[tuple[str, str], float],
) -> dict[str, float]:
    """Solve for the probability of ending in Won from each open stage, given transition shares.

    Stages with no path to Won get 0 and are excluded to keep the linear system nonsingular.
    """
    can_reach_won = {"Won"}
    for _ in OPEN_STAGES:
        can_reach_won |= {
            src for src, dst in shares if src in OPEN_STAGES and dst in can_reach_won
        }
    stages = [stage for stage in OPEN_STAGES if stage in can_reach_won]
    win_probs = dict.fromkeys(OPEN_STAGES, 0.0)
    if stages:
        transition_matrix = np.array(
            [[shares.get((src, dst), 0.0) for dst in stages] for src in stages]
        )
        direct_win_probs = np.array([shares.get((src, "Won"), 0.0) for src in stages])
        solution = np.linalg.solve(
            np.eye(len(stages)) - transition_matrix, direct_win_probs
        )
        win_probs.update(zip(stages, solution.clip(0, 1).tolist()))
    return win_probs
