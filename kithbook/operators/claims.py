"""Greedy all-or-nothing allocation of items to groups.

Groups are processed in ascending order. A group loses if any of its items is already allocated, and
its other items stay available to later groups. Each outcome can thus depend on the previous one.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithbook.operators.components import connected_components
from kithbook.operators.joins import lookup, union_all
from kithbook.operators.running import running_count, with_running_measures
from kithbook.operators.skew import salted_key
from kithbook.sources.workspace import ScratchSpace, materialize

MAX_CLAIMS_PER_TASK = 200_000


def find_losing_groups(
    claims: DataFrame,
    group_col: str,
    item_col: str,
    claims_per_task: int = MAX_CLAIMS_PER_TASK,
) -> DataFrame:
    """Return the losing groups, given distinct (group, item) rows with 64-bit group IDs.

    Each iteration eliminates, in parallel, all groups that conflict with a definite winner. This
    usually converges quickly, but resolves a chain of overlapping groups only two at a time. If an
    iteration fails to halve the pending claims, the next also splits them into connected components
    that share no items. Components are resolved in parallel, each processing at most
    ``claims_per_task`` claims in order.
    """
    pending_claims = claims.select(
        F.col(group_col).alias("group"), F.col(item_col).alias("item")
    )
    losers = [pending_claims.select("group").limit(0)]
    previous_count = math.inf
    with ScratchSpace(claims.sparkSession) as scratch:
        while count := (
            contested := scratch.materialize(_find_contested_claims(pending_claims))
        ).count():
            new_losers = _find_definite_losers(contested)
            if count > previous_count / 2:
                new_losers = new_losers.union(
                    _resolve_conflict_components(contested, claims_per_task, scratch)
                )
            losers.append(scratch.materialize(new_losers.distinct()))
            join_key = salted_key(contested, "group", spread_by="item")
            pending_claims = lookup(
                contested.drop("first"), losers[-1], join_key, "left_anti"
            )
            previous_count = count
        return materialize(union_all(losers).toDF(group_col))


def _find_contested_claims(claims: DataFrame) -> DataFrame:
    """Return claims on items with multiple claimants, adding the lowest group ID as ``first``."""
    contested_items = (
        claims.groupBy("item")
        .agg(F.min("group").alias("first"), F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    return lookup(
        claims,
        contested_items.drop("length"),
        salted_key(claims, "item", spread_by="group"),
    )


def _find_definite_losers(contested: DataFrame) -> DataFrame:
    """Return groups that conflict with a definite winner: a group ranked first on all its items."""
    blocked_claims = contested.filter(F.col("group") > F.col("first"))
    blocked_groups = blocked_claims.select(F.col("group").alias("first")).distinct()
    join_key = salted_key(blocked_claims, "first", spread_by="group")
    return lookup(blocked_claims, blocked_groups, join_key, "left_anti").select("group")


def _resolve_conflict_components(
    contested: DataFrame, limit: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the losing groups among the first ``limit`` claims of each connected component.

    Later claims cannot change these outcomes.
    """
    conflict_edges = contested.filter(F.col("group") > F.col("first")).select(
        "group", "first"
    )
    components = connected_components(conflict_edges.distinct().toDF("a", "b"), scratch)
    join_key = salted_key(contested, "group", spread_by="item")
    component_claims = scratch.materialize(
        lookup(contested, components.toDF("group", "tangle"), join_key)
    )
    return (
        with_running_measures(
            component_claims, ["tangle"], ["group", "item"], turn=running_count()
        )
        .filter(F.col("turn") <= limit)
        .groupBy("tangle")
        .applyInArrow(_make_claim_resolver(), "group bigint")
    )


def _make_claim_resolver() -> Callable[[pa.Table], pa.Table]:
    # A nested function is pickled by value, so executors do not need this package installed.
    def resolve_claims(claims):
        items_by_group = {}
        for group, item in zip(claims["group"].to_pylist(), claims["item"].to_pylist()):
            items_by_group.setdefault(group, []).append(item)
        allocated, losers = set(), []
        for group in sorted(items_by_group):
            if allocated.isdisjoint(items_by_group[group]):
                allocated.update(items_by_group[group])
            else:
                losers.append(group)
        return pa.table({"group": pa.array(losers, pa.int64())})

    return resolve_claims
