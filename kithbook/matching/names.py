"""Fuzzy matching of contact names within a company, up to an edit distance of 1.

Deletion variants avoid an all-pairs comparison within each company. Two names are one edit apart
exactly if they become equal when one character is deleted from one of them, or from the same
position in both. Each name is therefore indexed by its few deletion variants, and only names that
share a variant are paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.text import folded
from kithbook.operators.joins import lookup
from kithbook.operators.skew import salted_key, get_shuffle_partitions
from kithbook.schema import CONTACTS
from kithbook.sources.tables import Source, read_table
from kithbook.sources.workspace import materialize

CONTACTS_PER_BLOCK = 500


def similar_contact_names(
    spark: SparkSession, source: Source, contacts_per_block: int = CONTACTS_PER_BLOCK
) -> DataFrame:
    """Return all pairs of contacts at the same company whose names have an edit distance of 0 or 1.

    Case and leading or trailing spaces are ignored. Matching runs on distinct spellings, which are
    then expanded to contacts. To limit skew, very common spellings are split into blocks so that
    their pairs are generated across many tasks.
    """
    contacts = (
        read_table(spark, source, CONTACTS)
        .select("id", folded("company").alias("company"), folded("name").alias("name"))
        .dropna()
    )
    spelling = F.struct(
        F.min("id").alias("id"),
        F.ceil(F.count("*") / contacts_per_block).alias("blocks"),
    )
    spellings = materialize(
        contacts.groupBy("company", "name").agg(
            spelling.alias("spelling"), F.count("*").alias("n")
        )
    )
    exact_matches = (
        spellings.filter(F.col("n") > 1).select("spelling", "spelling").toDF("a", "b")
    )
    contact_spellings = lookup(
        contacts, spellings, ["company", salted_key(contacts, "name")]
    )
    pairs = _expand_to_contact_pairs(
        exact_matches.unionByName(_find_candidate_spelling_pairs(spellings)),
        contact_spellings,
    )
    # Variants were joined by hash, so verify each pair on the text to rule out collisions.
    return (
        pairs.filter(F.col("a.company") == F.col("b.company"))
        .select(
            F.least("a.id", "b.id").alias("contact_id"),
            F.greatest("a.id", "b.id").alias("other_contact_id"),
            F.levenshtein("a.name", "b.name", 1).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
    )


def _find_candidate_spelling_pairs(spellings: DataFrame) -> DataFrame:
    """Return pairs (``a``, ``b``) of different spellings that share a deletion variant."""
    position = F.col("place")
    # Position 0 deletes nothing, so it yields the original name.
    variant = F.concat(F.left("name", position - 1), F.substr("name", position + 1))
    variants = spellings.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length("name")))
    ).select(F.xxhash64("company", variant).alias("form"), "place", "spelling")
    left = variants.toDF("form", "a_place", "a")
    right = variants.toDF("form", "b_place", "b")
    is_single_edit = (F.col("a_place") == F.col("b_place")) | (
        F.least("a_place", "b_place") == 0
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and would broadcast all variants.
    return (
        left.join(right.hint("merge"), "form")
        .filter(is_single_edit & (F.col("a.id") < F.col("b.id")))
        .select("a", "b")
        .distinct()
    )


def _expand_to_contact_pairs(
    spelling_pairs: DataFrame, contact_spellings: DataFrame
) -> DataFrame:
    """Expand spelling pairs (``a``, ``b``) to contact pairs, returning each pair once."""
    join_keys = ["spelling_id", "block"]
    # Use a fixed partition count because these joins can fan out a small input into many rows.
    num_partitions = get_shuffle_partitions(contact_spellings.sparkSession)
    contact_blocks = contact_spellings.select(
        F.col("spelling.id").alias("spelling_id"),
        F.pmod(F.xxhash64("id"), "spelling.blocks").alias("block"),
        F.struct("id", "company", "name").alias("contact"),
    ).repartition(num_partitions, *join_keys)
    pairs = spelling_pairs
    for side in ("a", "b"):
        block = F.explode(F.sequence(F.lit(0), F.col(f"{side}.blocks") - 1))
        pairs = (
            pairs.select(
                "a", "b", F.col(f"{side}.id").alias("spelling_id"), block.alias("block")
            )
            .join(contact_blocks.hint("merge"), join_keys)
            .withColumn(side, F.col("contact"))
        )
    return pairs.filter(
        (F.col("a.name") != F.col("b.name")) | (F.col("a.id") < F.col("b.id"))
    )
