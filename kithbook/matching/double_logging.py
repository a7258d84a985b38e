"""Deduplicate interactions that were logged more than once under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.operators.joins import lookup
from kithbook.operators.skew import salted_key
from kithbook.schema import INTERACTIONS
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import Source, read_with_stored_schema

_CONTENT_COLUMNS = ("contact_id", "channel", "notes", "received_at")


def find_duplicate_interactions(interactions: DataFrame) -> DataFrame:
    """Return interactions that duplicate one with a lower id, with the lowest id as ``kept_id``.

    The full content is compared. The comparison is null-safe, and null differs from an empty string.
    """
    content = F.to_json(
        F.struct("contact_id", "channel", "notes", F.unix_micros("received_at"))
    )
    keyed = interactions.select("id", "contact_id", content.alias("content"))
    survivors = keyed.groupBy("content").agg(F.min("id").alias("kept_id"))
    matched = lookup(keyed, survivors, salted_key(keyed, "content"))
    return matched.filter(F.col("id") > F.col("kept_id")).drop("content")


def double_logged_interactions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the deduplicated interactions and return the removed duplicates (``surplus``)."""

    def build(staging: Draft) -> None:
        interactions = read_with_stored_schema(spark, source, INTERACTIONS)
        # Prefilter by content hash to find the few candidate duplicates without shuffling notes.
        hashed = interactions.withColumn("content_hash", F.xxhash64(*_CONTENT_COLUMNS))
        duplicate_hashes = staging.materialize(_find_duplicate_hashes(hashed))
        candidates = staging.materialize(
            lookup(hashed, duplicate_hashes, salted_key(hashed, "content_hash"))
        )
        duplicates = staging.write("surplus", find_duplicate_interactions(candidates))
        staging.write(
            INTERACTIONS.name, interactions.join(duplicates, "id", "left_anti")
        )

    output_dir = run_step(
        spark, "double_logged_interactions", source, output, [INTERACTIONS], build
    )
    return read_output(spark, output_dir, "surplus")


def _find_duplicate_hashes(hashed: DataFrame) -> DataFrame:
    return (
        hashed.groupBy("content_hash").count().filter(F.col("count") > 1).drop("count")
    )
