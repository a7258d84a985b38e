"""Scalability tests for query plans, data skew and shared cluster storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kithbook.analytics.attribution import order_last_touch
from kithbook.analytics.history import contact_timeline
from kithbook.analytics.leads import lead_first_response
from kithbook.analytics.revenue import customer_statement
from kithbook.cli import find_commands
from kithbook.extracts.joins import leads_with_contacts, orders_with_emails
from kithbook.matching.names import similar_contact_names
from kithbook.operators.joins import lookup
from kithbook.reports.activity import interactions_per_contact
from kithbook.reports.customers import orders_per_customer
from kithbook.reports.leads import lead_interaction_counts
from kithbook.reports.orders import order_history, order_vs_average, orders_for_customer
from kithbook.reports.overview import contact_360, contact_profiles
from kithbook.sources.workspace import materialize, get_shared_folder
from tests.support import executed_plan, collect_rows, settings, write_tables

READ_ONLY_PACKAGES = ("reports", "extracts", "quality.checks", "analytics")
READ_ONLY_QUERIES = [
    query
    for query in find_commands().values()
    if query.__module__.removeprefix("kithbook.").startswith(READ_ONLY_PACKAGES)
]


@pytest.mark.parametrize("query", READ_ONLY_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_forced_broadcast(spark, awkward, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = query(spark, awkward)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|BroadcastExchange", plan
    )


@pytest.fixture(scope="module")
def one_busy_person(tmp_path_factory):
    """Write tables with worst-case skew: all rows share one contact and one timestamp."""
    skewed_rows = [{"created_at": "2024-01-01", "received_at": "2024-01-01"}] * 8000
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        contacts=[{}],
        customers=[{}],
        leads=skewed_rows,
        interactions=skewed_rows,
        customer_orders=skewed_rows,
    )


@pytest.mark.parametrize(
    "query",
    [
        contact_timeline,
        customer_statement,
        lead_first_response,
        order_last_touch,
        contact_360,
        lead_interaction_counts,
        order_history,
        order_vs_average,
        leads_with_contacts,
        orders_with_emails,
    ],
)
def test_hot_key_is_distributed_across_partitions(
    spark, one_busy_person, as_if_large, query
):
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, fixed_partitions_conf):
        rows = collect_rows(query(spark, one_busy_person), "*", F.spark_partition_id())
    partition_sizes = [
        sum(row[-1] == partition_id for row in rows) for partition_id in range(16)
    ]
    assert sum(partition_sizes) >= 8000
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_aqe_skew_join_applies_to_lookup_between_aggregations(spark, as_if_large):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    df = spark.range(0, 120_000, numPartitions=8).withColumns(
        {"key": join_key, "n": F.hash("id")}
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup(df, df.groupBy("key").count(), "key")
        plan = executed_plan(joined_df.groupBy("key").agg(F.max("n"), F.max("count")))
    assert "skew=true" in plan


def test_small_input_prefilters_lookup_table_with_broadcast_semi_join(spark):
    lookup_df = spark.range(20_000_000).withColumn("double", 2 * F.col("id"))
    joined_df = lookup(spark.range(-1, 2), lookup_df, "id", "left")
    assert re.search("BroadcastHashJoin .* LeftSemi", executed_plan(joined_df))
    assert sorted(collect_rows(joined_df)) == [(-1, None), (0, 0), (1, 2)]


def test_exploded_name_variants_are_not_broadcast(spark, sample):
    assert "SortMergeJoin [form#" in executed_plan(similar_contact_names(spark, sample))


def test_common_name_pairs_are_distributed_across_partitions(spark, tables):
    source = tables(contacts=[{"name": "Kim", "company": "Acme"}] * 1000)
    pairs_df = similar_contact_names(spark, source, contacts_per_block=20)
    partition_sizes = [
        size
        for _, size in collect_rows(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 1000 * 999 / 2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_scans_read_only_required_data(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(customer_id,42)" in executed_plan(
            orders_for_customer(spark, sample)
        )
        assert "struct<contact_id:bigint>" in executed_plan(
            interactions_per_contact(spark, sample)
        )
        assert "notes" not in executed_plan(contact_360(spark, sample))
        assert (
            executed_plan(orders_per_customer(spark, sample)).count("customer_orders")
            == 1
        )


def test_filter_is_pushed_down_through_lookup_without_hot_keys(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        execution = (
            contact_profiles(spark, sample)
            .where("contact_id = 42")
            ._jdf.queryExecution()
        )
        assert re.search(
            r"EqualTo\(id,42\).*struct<id:bigint,name",
            execution.executedPlan().toString(),
        )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, overrides), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        materialized_df = materialize(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
