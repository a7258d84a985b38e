"""Group contacts that are likely duplicates of the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.text import folded, phone_key
from kithbook.operators.components import connected_components
from kithbook.operators.joins import lookup
from kithbook.operators.skew import salted_key
from kithbook.schema import CONTACTS
from kithbook.sources.tables import Source, read_table
from kithbook.sources.workspace import ScratchSpace, materialize


def find_duplicate_key_groups(contact_keys: DataFrame) -> DataFrame:
    """Find the (``contact_id``, ``key``) rows whose key occurs more than once.

    Each result row has ``contact_id``, ``group_id`` (the key's lowest contact id) and ``group_size``.
    """
    groups = (
        contact_keys.groupBy("key")
        .agg(F.min("contact_id").alias("group_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return lookup(
        contact_keys, groups, salted_key(contact_keys, "key", spread_by="contact_id")
    ).drop("key")


def duplicate_contact_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign every contact to a group of contacts linked by shared emails or phone numbers.

    Matching is transitive and ignores email case and phone number formatting. The group id is the
    lowest contact id in the group.
    """
    contacts = read_table(spark, source, CONTACTS).withColumnRenamed("id", "contact_id")
    match_keys = F.array(
        F.concat(F.lit("@"), folded("email")), F.concat(F.lit("#"), phone_key("phone"))
    )
    # Link each contact only to the lowest id per key to keep the edge count linear in the contacts.
    edges = (
        find_duplicate_key_groups(
            contacts.select("contact_id", F.explode(match_keys).alias("key"))
        )
        .filter(F.col("contact_id") != F.col("group_id"))
        .select(F.col("contact_id").alias("a"), F.col("group_id").alias("b"))
    )
    with ScratchSpace(spark) as scratch:
        components = materialize(connected_components(edges, scratch)).toDF(
            "contact_id", "key"
        )
    return contacts.join(
        find_duplicate_key_groups(components), "contact_id", "left"
    ).select(
        "contact_id",
        F.coalesce("group_id", "contact_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
