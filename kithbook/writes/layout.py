"""Cluster tables by foreign key to enable Parquet data skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.operators.joins import union_all
from kithbook.schema import INTERACTIONS, LEADS, ORDERS, Table
from kithbook.sources.publishing import Draft, run_step
from kithbook.sources.tables import Source, read_with_stored_schema, read_table

CLUSTER_KEYS = {ORDERS: "customer_id", INTERACTIONS: "contact_id", LEADS: "contact_id"}


def clustered(df: DataFrame, table: Table) -> DataFrame:
    """Sort by the cluster key so that file statistics prune most row groups in a key lookup.

    The secondary sort on id lets a hot key spread across multiple tasks and files.
    """
    return df.orderBy(CLUSTER_KEYS[table], "id")


def cluster_by_key(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish clustered copies of orders, interactions and leads, and return per-key statistics."""

    def build(staging: Draft) -> None:
        dfs_by_table = {
            table: read_with_stored_schema(spark, source, table)
            for table in CLUSTER_KEYS
        }
        staging.write_all(
            {table.name: clustered(df, table) for table, df in dfs_by_table.items()}
        )

    folder = run_step(
        spark, "cluster_by_key", source, output, list(CLUSTER_KEYS), build
    )
    return union_all(
        read_table(spark, folder, table)
        .groupBy(F.lit(table.name).alias("table_name"), F.col(key).alias("key_value"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        for table, key in CLUSTER_KEYS.items()
    )
