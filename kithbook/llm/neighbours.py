"""Lead and lag over a global sort order, with one shuffle and no single-partition window.

Rows are range-partitioned into evenly sized slices. Rows near a boundary are replicated to both
slices, so a window over each slice gives the same result as a global window. Boundaries are computed
from the sort columns alone, their number is capped by configuration, and they never affect the
result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithbook.llm.expressions import partition_point
from kithbook.operators.skew import get_max_salt_buckets
from kithbook.sources.workspace import ScratchSpace

MIN_SLICE_ROWS = 32
_SAMPLES_PER_SLICE = 8


def with_neighbours(
    df: DataFrame, order: Sequence[Column | str], shown: Column, offsets: Sequence[int]
) -> DataFrame:
    """Add a ``neighbours`` array with the value of ``shown`` at each row offset.

    Out-of-range offsets yield null. Rows are sorted by ``order``, ascending with nulls first.
    Rows with equal sort keys must be interchangeable.
    """
    sort_columns = (F.col(col) if isinstance(col, str) else col for col in order)
    sort_key = F.struct(
        *(col.alias(f"part_{index}") for index, col in enumerate(sort_columns))
    )
    keyed_rows = df.select(sort_key.alias("position"), F.struct("*").alias("row"))
    boundaries = _slice_boundaries(
        keyed_rows.select("position"), reach=max(map(abs, offsets))
    )

    sort_key, first_slice = F.col("_position"), F.col("_left")
    boundary = F.get(boundaries, first_slice)
    primary_slice = F.when(sort_key >= boundary["cut"], first_slice + 1).otherwise(
        first_slice
    )
    last_slice = F.when(sort_key >= boundary["first"], first_slice + 1).otherwise(
        first_slice
    )
    window = Window.partitionBy("_slice").orderBy("_position")
    return (
        keyed_rows.select(F.col("position").alias("_position"), "row.*")
        .withColumn(
            "_left", partition_point(boundaries, lambda b: b["last"] < sort_key)
        )
        .withColumn("_slice", F.explode_outer(F.sequence(first_slice, last_slice)))
        .withColumn("_is_own", F.col("_slice") == primary_slice)
        .withColumn(
            "neighbours",
            F.array(*(F.lead(shown, offset).over(window) for offset in offsets)),
        )
        .filter("_is_own")
        .drop("_position", "_left", "_slice", "_is_own")
    )


def _slice_boundaries(sort_keys: DataFrame, reach: int) -> Column:
    """Return the slice boundaries as a literal array.

    Each entry holds the boundary key (``cut``) and the ``first`` and ``last`` keys of the overlap,
    which spans ``reach`` distinct keys on each side.
    """
    with ScratchSpace(sort_keys.sparkSession) as scratch:
        sort_keys = scratch.materialize(sort_keys)
        num_rows = max(sort_keys.count(), 1)
        num_slices = min(
            num_rows // MIN_SLICE_ROWS, get_max_salt_buckets(sort_keys.sparkSession)
        )
        sample = sort_keys.sample(num_slices * _SAMPLES_PER_SLICE / num_rows, seed=0)
        split_points = _sorted_sample_literal(sample, every=_SAMPLES_PER_SLICE)

        range_id = partition_point(
            split_points, lambda split: split["position"] < F.col("position")
        )
        rank = F.dense_rank().over(Window.partitionBy("stretch").orderBy("position"))
        overlap_keys = (
            sort_keys.withColumn("stretch", range_id)
            .withColumn("rank", rank)
            .filter((F.col("rank") <= 2 * reach) & (F.col("stretch") > 0))
            .groupBy("stretch")
            .agg(F.sort_array(F.collect_set("position")).alias("head"))
            .filter(F.size("head") == 2 * reach)
        )
        indices = {"first": 0, "cut": reach, "last": 2 * reach - 1}
        return _sorted_sample_literal(
            overlap_keys.select(
                [F.get("head", i).alias(name) for name, i in indices.items()]
            )
        )


def _sorted_sample_literal(df: DataFrame, every: int = 1) -> Column:
    """Sort the rows and return every nth one (n = ``every``) as a literal array of structs.

    All rows are collected into one array, so the input size must be bounded.
    """
    sorted_rows = F.sort_array(F.collect_list(F.struct("*")))
    sample_json = df.select(
        F.to_json(F.filter(sorted_rows, lambda _, i: i % every == every - 1))
    )
    return F.from_json(
        F.lit(sample_json.first()[0]), f"array<{df.schema.simpleString()}>"
    )
