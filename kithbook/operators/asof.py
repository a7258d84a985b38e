"""As-of join: match each row to the nearest event in time."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithbook.operators.running import last_seen, with_running_measures


def with_nearest_event(
    df: DataFrame,
    events: DataFrame,
    on: str,
    row_time: str,
    event_time: str,
    direction: Literal["before", "after"],
) -> DataFrame:
    """Add ``event``, the nearest event with the same key in ``direction``, including exact matches.

    Events must have an ``id``, which orders events with equal timestamps. ``event`` is a struct of
    their non-key columns; it is null if no event matches or the row's key or timestamp is null.

    Joining on the key would pair every row with every event of a hot key. Instead, both inputs are
    unioned and ordered by time, and the last event seen is forward-filled onto each row.
    """
    payload_cols = [
        name for name in events.columns if name not in (on, event_time, "id")
    ]
    combined = (
        events.dropna(subset=[on, event_time])
        .select(
            on,
            F.unix_micros(event_time).alias("_time"),
            F.col("id").alias("_id"),
            *(F.col(name).alias(f"_event_{name}") for name in payload_cols),
        )
        .unionByName(
            df.withColumn("_time", F.unix_micros(row_time)), allowMissingColumns=True
        )
    )
    is_left_row = F.col("_id").isNull()
    event = F.struct(
        F.col("_id").alias("id"),
        F.timestamp_micros("_time").alias(event_time),
        *(F.col(f"_event_{name}").alias(name) for name in payload_cols),
    )
    time = F.col("_time")
    tiebreaker = F.coalesce("_id", F.xxhash64(*df.columns))
    if direction == "after":
        time = F.bitwise_not(time)
        tiebreaker = F.bitwise_not(tiebreaker)
    # Nulls sort first, so a row with a null timestamp matches no event.
    nearest = last_seen(F.when(~is_left_row, event))
    filled = with_running_measures(
        combined, [on], [time, is_left_row, tiebreaker], event=nearest
    )
    return filled.filter(is_left_row).select(*df.columns, "event")
