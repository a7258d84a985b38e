"""Tracking lead stages from a stream of stage moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.operators.joins import flag_matches, lookup
from kithbook.schema import CUSTOMERS, LEADS, STAGE_MOVES
from kithbook.sources.tables import Source, read_tables
from kithbook.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    open_sink,
    read_stream,
    run_stream,
)
from kithbook.streaming.sink import Batch, StreamingTable
from kithbook.writes.leads import STAGE_UPDATE
from kithbook.writes.verdicts import QUARANTINE, accepted, refused

LEAD_STAGES = StreamingTable(
    "lead_stages",
    "contact_id bigint, stage string, last_move_id bigint, move_count bigint, "
    "first_won_move_id bigint, is_new_customer boolean",
    keys=("contact_id",),
)
NEW_CUSTOMERS = StreamingTable("new_customers", "contact_id bigint")
REJECTED_MOVES = StreamingTable(QUARANTINE, f"{STAGE_MOVES.ddl}, reasons string")


def stream_lead_stage(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the stage of each contact with a lead, using its valid move with the highest id.

    A contact that is not a customer is emitted to ``new_customers`` once, on its first move to Won.
    """
    sink = open_sink(
        spark, "stream_lead_stage", source, output, [STAGE_MOVES, LEADS, CUSTOMERS]
    )

    def process_batch(moves: DataFrame, batch: Batch) -> None:
        leads, customers = read_tables(spark, source, LEADS, CUSTOMERS)
        validated = STAGE_UPDATE.judge(moves)
        lead_contact_ids = leads.select("contact_id").distinct()
        batch_states = lookup(
            _merge_states(_moves_to_states(accepted(validated))),
            lead_contact_ids,
            "contact_id",
            "left_semi",
        )
        previous_states = batch.read(LEAD_STAGES).withColumnRenamed(
            "is_new_customer", "was_announced"
        )
        merged = _merge_states(
            batch_states.unionByName(
                previous_states.join(batch_states, "contact_id", "left_semi")
            )
        )
        customer_contact_ids = customers.select("contact_id")
        stages = batch.draft.materialize(
            flag_matches(
                merged, customer_contact_ids, "contact_id", "is_customer"
            ).withColumn(
                "is_new_customer",
                F.col("first_won_move_id").isNotNull() & ~F.col("is_customer"),
            )
        )
        batch.write(
            {
                LEAD_STAGES: stages,
                NEW_CUSTOMERS: stages.filter(
                    F.col("is_new_customer") & ~F.col("was_announced")
                ),
                REJECTED_MOVES: refused(validated),
            }
        )

    moves = read_stream(spark, source, STAGE_MOVES, pace).dropDuplicates(["move_id"])
    run_stream(moves, sink, process_batch, pace)
    return sink.read(LEAD_STAGES)


def _moves_to_states(moves: DataFrame) -> DataFrame:
    """Convert each move to a partial state for its contact."""
    return moves.select(
        "contact_id",
        "stage",
        F.col("move_id").alias("last_move_id"),
        F.lit(1).alias("move_count"),
        F.when(F.col("stage") == "Won", F.col("move_id")).alias("first_won_move_id"),
        F.lit(False).alias("was_announced"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    """Merge the partial states of each contact; their order does not matter."""
    return states.groupBy("contact_id").agg(
        F.max_by("stage", "last_move_id").alias("stage"),
        F.max("last_move_id").alias("last_move_id"),
        F.sum("move_count").alias("move_count"),
        F.min("first_won_move_id").alias("first_won_move_id"),
        F.bool_or("was_announced").alias("was_announced"),
    )
