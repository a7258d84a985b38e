"""Skew-resistant running totals, row numbers and look-backs.

A window partitioned by key sorts all rows of a hot key in one task. This module instead
range-partitions a hot key into slices of roughly equal size and runs the window per key and slice.
Each slice is then combined with a prefix summary of the preceding slices. The number of slices is
bounded by configuration rather than data size, so the summaries are safe to broadcast. Without hot
keys this is a plain window.

Slice boundaries come from a sample but are embedded in the plan as literals. They affect task
balance, never the result, and a retried task sees the same slices.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from kithbook.operators.skew import get_max_salt_buckets, min_rows_to_split

SAMPLES_PER_SLICE = 20

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningMeasure:
    """A running value that can be computed slice by slice.

    ``within`` computes the value within one slice. ``summary`` aggregates a slice, given each row's
    position, and ``merge`` aggregates summaries in order. ``resume`` produces the result from the
    merged summary of the preceding slices (null if there are none) and the slice-local value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    merge: Callable[[Column], Column]
    resume: Callable[[Column, Column], Column]


def running_total(value: Column) -> RunningMeasure:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return RunningMeasure(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda position: F.sum(value),
        merge=F.sum,
        resume=lambda prefix, local: F.coalesce(prefix + local, local),
    )


def running_count() -> RunningMeasure:
    """Compute a 1-based, 64-bit row number."""
    return running_total(F.lit(1))


def last_seen(value: Column) -> RunningMeasure:
    """Forward-fill with the last non-null value at or before the current row."""
    return RunningMeasure(
        within=lambda window: _last_non_null(value).over(_cumulative_frame(window)),
        summary=lambda position: F.max_by(value, F.when(value.isNotNull(), position)),
        merge=_last_non_null,
        resume=lambda prefix, local: F.coalesce(local, prefix),
    )


def preceding_max(value: Column) -> RunningMeasure:
    """Compute the maximum over the preceding rows; null for the first row of a key."""
    return RunningMeasure(
        within=lambda window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda position: F.max(value),
        merge=F.max,
        resume=F.greatest,
    )


def previous_row(*columns: str) -> RunningMeasure:
    """Get the previous row's ``columns`` as a struct; null for the first row of a key."""
    values = F.struct(*columns)
    return RunningMeasure(
        within=lambda window: F.lag(values).over(window),
        summary=lambda position: F.max_by(values, position),
        merge=_last_non_null,
        resume=lambda prefix, local: F.coalesce(local, prefix),
    )


def with_running_measures(
    rows: DataFrame, keys: Sequence[str], order: Order, **measures: RunningMeasure
) -> DataFrame:
    """Add one column per measure, computed over the rows of each key in ascending ``order``.

    With no keys, the measures span the whole table. Rows that tie on ``order`` stay in the same
    slice, so it should end with a unique tiebreaker column. The input is read several times;
    materialize it first if it is expensive to compute.
    """
    if not keys:
        # Treat the whole table as a single hot key. A literal key would be optimized out of the
        # windows, and Spark would then warn that they are unpartitioned.
        keyed_df = rows.withColumn("_whole", F.pmod(F.hash(order[-1]), F.lit(1)))
        return with_running_measures(keyed_df, ["_whole"], order, **measures).drop(
            "_whole"
        )
    position = _position(keys, order)
    boundaries = _choose_slice_boundaries(rows, position)
    if not boundaries:
        return _apply_window_measures(rows, keys, order, measures)
    sliced_df = _assign_slices(rows, position, boundaries)
    slice_keys = [*keys, "_slice"]
    # Repartition first to keep the columns that the window derives out of the shuffle.
    local_df = _apply_window_measures(
        sliced_df.repartition(*slice_keys), slice_keys, order, measures
    )
    prefix_df = _compute_prefix_summaries(
        sliced_df.filter("_is_hot"), keys, position, measures
    )
    result_cols = {
        name: measure.resume(F.col("_carried")[name], F.col(name))
        for name, measure in measures.items()
    }
    return (
        local_df.join(
            F.broadcast(prefix_df), F.struct(*slice_keys) == F.col("_part"), "left"
        )
        .withColumns(result_cols)
        .select(*dict.fromkeys([*rows.columns, *measures]))
    )


def _apply_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    measures: dict[str, RunningMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _position(keys: Sequence[str], order: Order) -> Column:
    """Build a sort key struct that orders rows by key hash, then by ``order``."""
    order_cols = [
        F.col(column) if isinstance(column, str) else column for column in order
    ]
    aliased_cols = [
        column.alias(f"order_{index}") for index, column in enumerate(order_cols)
    ]
    return F.struct(F.xxhash64(*keys).alias("key_hash"), *aliased_cols)


def _choose_slice_boundaries(rows: DataFrame, position: Column) -> list[Row]:
    """Return ascending slice boundaries for the keys that span at least one full slice."""
    spark = rows.sparkSession
    row_count = rows.count()
    num_slices = min(
        math.ceil(row_count / min_rows_to_split(spark)), get_max_salt_buckets(spark)
    )
    if num_slices <= 2:
        return []
    sample_df = (
        rows.sample(min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0)
        .agg(F.sort_array(F.collect_list(position)).alias("sample"))
        .filter(F.size("sample") > 0)
    )
    quantiles = F.transform(
        F.sequence(F.lit(1), F.lit(num_slices - 1)),
        lambda index: F.get(
            "sample", (index / num_slices * F.size("sample")).cast("int")
        ),
    )
    json_options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    boundaries = (
        sample_df.select(F.explode(quantiles).alias("cut"))
        .select("cut.key_hash", F.to_json("cut", json_options).alias("json"))
        .collect()
    )
    boundaries_per_key = Counter(boundary.key_hash for boundary in boundaries)
    return [
        boundary for boundary in boundaries if boundaries_per_key[boundary.key_hash] > 1
    ]


def _assign_slices(
    rows: DataFrame, position: Column, boundaries: list[Row]
) -> DataFrame:
    """Add ``_is_hot`` to mark the keys being split, and ``_slice``, which is 0 for all other keys.

    A row's slice is the number of boundaries before it, found by binary search with one projection
    per step. The search tree is padded by repeating the last boundary.
    """
    # Casting to the DDL type string makes the fields nullable like those of the boundaries, which
    # avoids a cast at every step.
    position_type = rows.select(position).dtypes[0][1]
    is_hot = position["key_hash"].isin({row.key_hash for row in boundaries})
    sliced_df = rows.withColumn("_is_hot", is_hot).withColumns(
        {
            "_position": F.when(F.col("_is_hot"), position.cast(position_type)),
            "_slice": F.lit(0),
        }
    )
    stride = 2 ** len(boundaries).bit_length()
    tree = [row.json for row in boundaries] + [boundaries[-1].json] * (
        stride - 1 - len(boundaries)
    )
    while stride > 1:
        pivots_json = F.lit(f"[{','.join(tree[stride // 2 - 1 :: stride])}]")
        pivot = F.get(F.from_json(pivots_json, f"array<{position_type}>"), "_slice")
        is_after_pivot = F.when(F.col("_position") > pivot, 1).otherwise(0)
        sliced_df = sliced_df.withColumn("_slice", 2 * F.col("_slice") + is_after_pivot)
        stride //= 2
    return sliced_df.drop("_position")


def _compute_prefix_summaries(
    sliced_df: DataFrame,
    keys: Sequence[str],
    position: Column,
    measures: dict[str, RunningMeasure],
) -> DataFrame:
    """For each key and slice, merge the summaries of that key's preceding slices."""
    summaries_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(measure.summary(position).alias(name) for name, measure in measures.items())
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = [
        measure.merge(F.col(name)).over(window).alias(name)
        for name, measure in measures.items()
    ]
    return summaries_df.select(
        F.struct(*keys, "_slice").alias("_part"),
        F.struct(*prefix_cols).alias("_carried"),
    )
