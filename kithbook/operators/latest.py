"""Select the latest row per key.

Throughout the library, a null timestamp sorts as newer than any other. Ties on timestamp, such as
between rows from the same write, go to the higher id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(timestamp_col: str) -> list[Column]:
    """Return sort expressions that order rows from newest to oldest."""
    return [F.desc_nulls_first(timestamp_col), F.desc("id")]


def recency(timestamp_col: str) -> Column:
    """Return a sort key that is greater for newer rows, for aggregates that take no sort order."""
    return F.struct(
        F.col(timestamp_col).isNull().alias("is_undated"), timestamp_col, "id"
    )


def first_per_key(df: DataFrame, keys: Sequence[str], *order: Column) -> DataFrame:
    """Return the first row per key in the given order, with all of its columns.

    Spark applies the row number filter both before and after the shuffle, so each task shuffles at
    most one row per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def latest_per_key(df: DataFrame, key: str, timestamp_col: str) -> DataFrame:
    return first_per_key(df, [key], *newest_first(timestamp_col))
