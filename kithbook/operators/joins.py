"""Join helpers, mainly for skewed keys where one parent may account for a large share of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kithbook.operators.skew import SaltedKey, will_be_broadcast

JoinKey = str | SaltedKey | Sequence[str | SaltedKey]


def lookup(
    rows: DataFrame,
    entries: DataFrame,
    on: JoinKey,
    how: str = "inner",
    splittable: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``entries``, unique on the id or string columns ``on``.

    Neither side is assumed to be small: Spark broadcasts one only if its size allows. Otherwise hot
    keys are split across tasks in one of two ways. For a key from ``salted_key``, hot rows are
    salted and their lookup entries replicated to every salt bucket. Any other key is left to
    adaptive query execution (AQE).

    With no hot keys, or when ``entries`` is broadcast, this is a plain join, which allows predicate
    pushdown and lets downstream steps reuse its partitioning. ``splittable`` gives up both even in
    those cases, so that AQE can handle skew the sample missed. ``unique`` declares that ``rows`` is
    also unique on the join key, so no key can be hot.
    """
    key_specs = [on] if isinstance(on, str | SaltedKey) else list(on)
    join_keys = [
        spec.name if isinstance(spec, SaltedKey) else spec for spec in key_specs
    ]
    if will_be_broadcast(entries):
        return _join(rows, entries, join_keys, how, splittable)
    if how != "inner" and will_be_broadcast(rows):
        # Spark cannot broadcast the preserved side of the join. Its keys can still prefilter the
        # lookup table, so that a small feed does not shuffle a large table.
        entries = entries.join(rows, join_keys, "left_semi")
    salt_spec = next((spec for spec in key_specs if isinstance(spec, SaltedKey)), None)
    if not (salt_spec and (hot_keys := salt_spec.hot_values())):
        return _join(
            rows, entries, join_keys, how, splittable or not (salt_spec or unique)
        )
    key = F.col(salt_spec.name)
    bucket_counts = F.create_map(*map(F.lit, chain(*hot_keys.items())))
    num_buckets = F.when(key.isin(*hot_keys), bucket_counts[key]).otherwise(1)
    rows, entries = _salt_join_sides(rows, entries, num_buckets, salt_spec.spread_by)
    return _join(rows, entries, [*join_keys, "_salt"], how, splittable=True).drop(
        "_salt"
    )


def _salt_join_sides(
    rows: DataFrame, entries: DataFrame, num_buckets: Column, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each row to one of its key's salt buckets and replicate each entry to all of them."""
    return (
        rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_buckets)),
        entries.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def _join(
    rows: DataFrame,
    entries: DataFrame,
    join_keys: list[str],
    how: str,
    splittable: bool,
) -> DataFrame:
    """Join on the keys or, if ``splittable``, on a one-to-one encoding of them.

    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream step
    relies on its partitioning. Nothing is partitioned by the encoded keys, which guarantees both.
    """

    def encode_key(col_name: str, key: str) -> Column:
        if not splittable:
            return F.col(col_name)
        is_string = isinstance(rows.schema[key].dataType, StringType)
        return F.col(col_name).cast("binary") if is_string else F.bitwise_not(col_name)

    conditions = [
        encode_key(key, key) == encode_key(f"_entry_{key}", key) for key in join_keys
    ]
    key_aliases = {key: f"_entry_{key}" for key in join_keys}
    joined_df = rows.join(entries.withColumnsRenamed(key_aliases), conditions, how)
    return joined_df.drop(*key_aliases.values())


def flag_matches(
    rows: DataFrame, keys_df: DataFrame, on: JoinKey, flag_col: str
) -> DataFrame:
    """Add a boolean column marking rows whose key is in ``keys_df``, which must be distinct."""
    flagged_df = lookup(rows, keys_df.withColumn(flag_col, F.lit(True)), on, "left")
    return flagged_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def flag_groups(
    rows: DataFrame,
    key: SaltedKey,
    flag_col: str,
    condition: Column,
    subkeys: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Add a boolean column marking rows whose group's ``aggregates`` satisfy ``condition``.

    Rows are grouped by ``key`` and ``subkeys``; a row with a null in any of them has no group.
    Without hot keys this takes one shuffle by ``key``, which downstream steps can reuse. Otherwise
    the groups are aggregated separately and joined back, which computes the input twice but avoids
    skew.
    """
    keys = [key.name, *subkeys]
    if key.hot_values():
        agg_df = rows.groupBy(keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return flag_matches(
            rows, agg_df.filter(condition).select(keys), [key, *subkeys], flag_col
        )
    window = Window.partitionBy(keys)
    is_flagged = reduce(
        lambda acc, name: acc & F.col(name).isNotNull(), keys, condition
    )
    return (
        rows.repartition(key.name)
        .withColumns({name: expr.over(window) for name, expr in aggregates.items()})
        .select(*rows.columns, is_flagged.eqNullSafe(True).alias(flag_col))
    )


def filter_parents_with_children(
    parent_df: DataFrame, child_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the parent rows referenced by at least one child row."""
    return parent_df.join(
        _get_referenced_parent_ids(child_df, foreign_key), "id", "left_semi"
    )


def filter_parents_without_children(
    parent_df: DataFrame, child_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the parent rows that no child row references. Null foreign keys are ignored."""
    return parent_df.join(
        _get_referenced_parent_ids(child_df, foreign_key), "id", "left_anti"
    )


def _get_referenced_parent_ids(child_df: DataFrame, foreign_key: str) -> DataFrame:
    # AQE cannot split the right side of a semi or anti join, so deduplicate before the shuffle.
    return child_df.select(F.col(foreign_key).alias("id")).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def count_rows_per_table(
    tables: Mapping[str, DataFrame], name_col: str = "table_name"
) -> DataFrame:
    """Return each table's name and ``row_count``, including empty tables."""
    return union_all(
        df.select(F.lit(name).alias(name_col), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
