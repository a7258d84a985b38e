import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kithbook.operators.asof import with_nearest_event
from kithbook.operators.claims import find_losing_groups
from kithbook.operators.components import connected_components
from kithbook.operators.joins import lookup, filter_parents_without_children
from kithbook.operators.running import (
    last_seen,
    previous_row,
    running_count,
    running_total,
    with_running_measures,
)
from kithbook.operators.skew import salted_key
from kithbook.sources.workspace import ScratchSpace
from kithbook.writes.rows import assign_ids
from tests.support import at, collect_row_counts, collect_rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_measures_match_python_reference(spark, keys):
    pick = random.Random(0).choice
    rows = [
        (
            pick(["hot", "hot", None, f"k{n % 40}"]),
            pick([None, "", 'a"\\', "é", "𝄞"]),
            n,
            Decimal(pick([-150, 0, 99, 2500])) / 100,
            pick([None] * 60 + [n]),
        )
        for n in range(900)
    ]
    df = spark.createDataFrame(
        rows, "key string, rank string, id bigint, amount decimal(10,2), rare bigint"
    )
    result_df = with_running_measures(
        df,
        keys,
        ["rank", "id"],
        number=running_count(),
        total=running_total(F.col("amount")),
        seen=last_seen(F.col("rare")),
        before=previous_row("id"),
    )
    expected = []
    state = defaultdict(lambda: (0, 0, None, None))
    for key, _, n, amount, rare in sorted(
        rows, key=lambda r: (r[1] is not None, r[1] or "", r[2])
    ):
        group = key if keys else None
        count, total, last_non_null, previous_id = state[group]
        state[group] = (
            count + 1,
            total + amount,
            last_non_null if rare is None else rare,
            n,
        )
        expected.append((n, *state[group][:3], previous_id))
    actual = collect_rows(
        result_df, "id", "number", "total", "seen", F.col("before.id").alias("before")
    )
    assert sorted(actual) == sorted(expected)


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(500).select(F.xxhash64("id").alias("line"))
    expected = [
        (line, 2**40 + n) for n, (line,) in enumerate(sorted(collect_rows(df)), 1)
    ]
    for num_partitions in (1, 7):
        result_df = assign_ids(df.repartition(num_partitions), ["line"], after=2**40)
        assert sorted(collect_rows(result_df)) == expected


@pytest.mark.parametrize("direction", ["before", "after"])
def test_asof_join_matches_brute_force_search(spark, direction):
    pick = random.Random(1).choice
    times = [None, *(at(f"2024-01-{day:02}") for day in range(1, 12))]
    rows, events = (
        [(n, pick([1, 1, None, n % 30]), pick(times)) for n in range(size)]
        for size in (200, 300)
    )

    def find_nearest_event_id(key, time):
        candidates = [
            (t, n) for n, k, t in events if k == key and None not in (key, time, t)
        ]
        if direction == "before":
            return max(
                (event for event in candidates if event[0] <= time),
                default=(None, None),
            )[1]
        return min(
            (event for event in candidates if event[0] >= time), default=(None, None)
        )[1]

    dfs = [
        spark.createDataFrame(x, "id long, key long, time timestamp")
        for x in (rows, events)
    ]
    matched_df = with_nearest_event(*dfs, "key", "time", "time", direction)
    actual = collect_rows(matched_df, "id", F.col("event.id").alias("event"))
    assert sorted(actual) == [
        (n, find_nearest_event_id(key, time)) for n, key, time in rows
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    pick = random.Random(2).choice
    rows = [
        (n, pick(["hot", "hot and missing", None, str(n % 90)])) for n in range(600)
    ]
    df = spark.createDataFrame(rows, "id bigint, key string")
    lookup_keys = ["hot", *map(str, range(50))]
    lookup_df = spark.createDataFrame(list(enumerate(lookup_keys)), "n int, key string")
    join_key = salted_key(df, "key")
    assert {"hot", "hot and missing"} <= set(join_key.hot_values())
    expected_df = df.join(lookup_df, "key", how)
    assert collect_row_counts(
        lookup(df, lookup_df, join_key, how), *expected_df.columns
    ) == collect_row_counts(expected_df)


def test_detects_all_hot_keys_regardless_of_count(spark):
    df = spark.range(3_000).withColumn("key", F.col("id") % 150)
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert salted_key(df, "key").hot_values() == dict.fromkeys(range(150), 5)
    assert not salted_key(df, "key").hot_values()


def test_anti_join_ignores_null_child_keys(spark):
    children_df = spark.createDataFrame([(None,), (1,)], "parent_id bigint")
    assert sorted(
        collect_rows(
            filter_parents_without_children(spark.range(3), children_df, "parent_id")
        )
    ) == [(0,), (2,)]


def _random_candidate_sets():
    rng = random.Random(3)
    return {n: set(rng.sample(range(150), rng.randint(1, 4))) for n in range(-40, 120)}


@pytest.mark.parametrize(
    "wanted",
    [
        _random_candidate_sets(),
        {n: {n, n + 1} for n in range(400)},
        {n: {0, n} for n in range(300)},
        {},
    ],
    ids=["tangle", "chain", "one hot item", "none"],
)
def test_losing_groups_match_sequential_greedy_allocation(spark, wanted):
    allocated, expected = set(), []
    for group, items in sorted(wanted.items()):
        if allocated & items:
            expected.append((group,))
        else:
            allocated |= items
    claims = [(group, str(item)) for group, items in wanted.items() for item in items]
    claims_df = spark.createDataFrame(claims, "batch bigint, email string")
    assert (
        sorted(
            collect_rows(
                find_losing_groups(claims_df, "batch", "email", claims_per_task=251)
            )
        )
        == expected
    )


def test_connected_components_match_python_reference(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(-100, 0)] + [
        (2**62, n) for n in range(1000, 1100)
    ]
    edges += [(rng.randrange(1, 200), rng.randrange(1, 200)) for _ in range(110)]
    expected = []
    for edge in edges:
        overlapping = [nodes for nodes in expected if not nodes.isdisjoint(edge)]
        expected = [nodes for nodes in expected if nodes not in overlapping]
        expected.append(set(edge).union(*overlapping))

    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    actual = defaultdict(list)
    with ScratchSpace(spark) as scratch:
        for node, label in collect_rows(connected_components(edges_df, scratch)):
            actual[label].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
