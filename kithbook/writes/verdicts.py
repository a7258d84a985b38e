"""Validation of incoming rows. ``reasons`` holds a row's rejection reasons, or null if valid."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithbook.operators.joins import JoinKey, flag_groups, flag_matches
from kithbook.operators.skew import SaltedKey, salted_key

QUARANTINE = "quarantine"
BATCH_REFUSED = "batch_refused"

Validator = Callable[[DataFrame, Mapping[str, Column]], DataFrame]


def judge(rows: DataFrame, faults: Mapping[str, Column]) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the row's failed checks, in the given order."""
    failed_checks = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in faults.items())
    )
    return rows.withColumn("reasons", F.nullif(failed_checks, F.lit("")))


def reject_batches(
    validated_df: DataFrame, batches_df: DataFrame, reason: str, on: JoinKey
) -> DataFrame:
    """Reject all rows in the given batches. Rows already rejected keep their existing reasons."""
    flagged_df = flag_matches(
        validated_df, batches_df.select("batch_id").distinct(), on, "_listed"
    )
    return _reject_flagged_rows(flagged_df, reason)


def _reject_flagged_rows(flagged_df: DataFrame, reason: str) -> DataFrame:
    reasons = F.coalesce("reasons", F.when(F.col("_listed"), reason))
    return flagged_df.withColumn("reasons", reasons).drop("_listed")


def enforce_atomic_batches(validated_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Reject every batch that contains a rejected row, and deduplicate redelivered rows."""
    batch_key = salt_feed_key(feed_df, "batch_id")
    has_failures = F.col("_faults") > 0
    flagged_df = flag_groups(
        validated_df, batch_key, "_listed", has_failures, _faults=F.count("reasons")
    )
    return _reject_flagged_rows(flagged_df, BATCH_REFUSED).distinct()


def salt_feed_key(feed_df: DataFrame, column: str) -> SaltedKey:
    """Return a join key for a feed column, with its hot values salted by sequence number."""
    return salted_key(feed_df, column, spread_by=feed_df.columns[0])


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reasons").isNull()).drop("reasons")


def refused(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reasons").isNotNull())
