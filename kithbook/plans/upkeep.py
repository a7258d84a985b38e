"""Table maintenance between regular runs: schema migrations, clustering and quarantine retries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.concurrency import run_concurrently
from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.operators.joins import union_all
from kithbook.quality.audit import Rule
from kithbook.schema import INTERACTIONS, ORDER_STATUSES, ORDERS, TEXT, Field
from kithbook.sources.publishing import resolve_output_folder, read_output
from kithbook.sources.tables import (
    Source,
    dataset_path,
    get_source_folders,
    read_with_stored_schema,
    read_table,
    resolve_table_paths,
)
from kithbook.writes.contacts import upsert_contacts
from kithbook.writes.customers import promote_won_leads
from kithbook.writes.interactions import INTERACTION_LOAD
from kithbook.writes.layout import CLUSTER_KEYS, cluster_by_key
from kithbook.writes.leads import LEAD_LOAD
from kithbook.writes.loading import Load, run_load
from kithbook.writes.migrations import Migration, allow_values, migrate_table
from kithbook.writes.orders import ORDER_LOAD, insert_orders_by_email
from kithbook.writes.verdicts import BATCH_REFUSED, QUARANTINE

ORDER_MIGRATIONS = (
    Field("currency", TEXT, required=True, default="USD"),
    Rule("amount_not_positive", "amount > 0", "amount"),
    Rule(
        "refund_not_later",
        "status <> 'Refunded' OR updated_at > created_at",
        "updated_at",
    ),
    allow_values("status", (*ORDER_STATUSES, "Cancelled")),
)


def run_schema_migrations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    migrations: Sequence[Migration] = ORDER_MIGRATIONS,
) -> DataFrame:
    """Migrate the orders table, then load the order imports under the new schema and rules.

    Returns every order with its ``origin`` and a ``source_id``: its stored id or import line id.
    """
    output = resolve_output_folder(spark, source, output)
    migrate_table(spark, source, ORDERS, migrations, output, clock)
    migrated_source = _source_after_steps(source, output, f"migrate_{ORDERS.name}")
    inserted_df = insert_orders_by_email(spark, migrated_source, output, clock)
    existing_df = read_with_stored_schema(spark, migrated_source, ORDERS).select(
        F.lit("stored").alias("origin"), F.col("id").alias("source_id"), "*"
    )
    imported_df = inserted_df.withColumn("origin", F.lit("import")).withColumnRenamed(
        "line_id", "source_id"
    )
    return existing_df.unionByName(imported_df, allowMissingColumns=True)


def maintain_key_layout(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    arrange_first: bool = True,
    max_parts: int = 16,
) -> DataFrame:
    """Load interactions, leads and orders, keeping each table clustered by its foreign key.

    A load sorts only its new rows and appends them as a new part of the table, so a lookup reads
    one contiguous range per part. Once a table has ``max_parts`` parts, the next load compacts
    them. Only the first run needs ``arrange_first``. Returns the total row count, new row count and
    latest timestamp per key.
    """
    output = resolve_output_folder(spark, source, output)
    if arrange_first:
        cluster_by_key(spark, source, output)
        source = _source_after_steps(source, output, "cluster_by_key")

    def load_and_count(load_spec: Load) -> DataFrame:
        table = load_spec.table
        compact = len(resolve_table_paths(spark, source, table)) >= max_parts
        inserted_df = run_load(
            spark, load_spec, source, output, clock, cluster=True, copy=compact
        )
        return (
            read_table(
                spark, _source_after_steps(source, output, load_spec.name), table
            )
            .withColumn("is_new", F.col("id") >= inserted_df.agg(F.min("id")).scalar())
            .groupBy(F.col(CLUSTER_KEYS[table]).alias("key_value"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("is_new").alias("added_count"),
                F.max("received_at" if table is INTERACTIONS else "created_at").alias(
                    "last_at"
                ),
            )
            .select(F.lit(table.name).alias("table_name"), "*")
        )

    specs = (INTERACTION_LOAD, LEAD_LOAD, ORDER_LOAD)
    return union_all(
        run_concurrently(spark, [partial(load_and_count, spec) for spec in specs])
    )


def retry_quarantine(
    spark: SparkSession,
    source: Source,
    load_spec: Load,
    step_folder: str,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Retry the batches quarantined by the step in ``step_folder`` against the current tables.

    Publishes ``retry_<feed>`` like any other load, quarantining batches that are still rejected.
    Returns each batch with its line count and its invalid line counts before and after the retry.
    """
    output = resolve_output_folder(spark, source, output)
    quarantine_path = dataset_path(step_folder, QUARANTINE)
    retry_spec = replace(
        load_spec, name=f"retry_{load_spec.feed.name}", offered=quarantine_path
    )
    run_load(spark, retry_spec, source, output, clock)

    def summarize_quarantine(
        folder: str, line_count_col: str, invalid_count_col: str
    ) -> DataFrame:
        is_invalid = F.col("reasons") != BATCH_REFUSED
        by_batch = read_output(spark, folder, QUARANTINE).groupBy("batch_id")
        return by_batch.agg(
            F.count("*").alias(line_count_col),
            F.count_if(is_invalid).alias(invalid_count_col),
        )

    return (
        summarize_quarantine(step_folder, "line_count", "bad_lines_before")
        .join(
            summarize_quarantine(
                f"{output}/{retry_spec.name}", "left", "bad_lines_after"
            ),
            "batch_id",
            "left",
        )
        .select(
            F.lit(load_spec.feed.name).alias("feed"),
            "*",
            F.col("left").isNull().alias("is_loaded"),
        )
        .fillna(0, "bad_lines_after")
        .drop("left")
    )


def retry_refused_batches(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Load leads and orders, then retry rejected batches once their contacts and customers exist.

    Returns each initially rejected batch and whether the retry loaded it.
    """
    output = resolve_output_folder(spark, source, output)
    run_initial_load = partial(
        run_load, spark, source=source, output=output, clock=clock, copy=False
    )
    run_concurrently(
        spark,
        [
            partial(run_initial_load, LEAD_LOAD),
            partial(run_initial_load, ORDER_LOAD),
            partial(upsert_contacts, spark, source, output, clock),
        ],
    )
    source = _source_after_steps(
        source, output, LEAD_LOAD.name, ORDER_LOAD.name, "upsert_contacts"
    )
    lead_retries_df = retry_quarantine(
        spark, source, LEAD_LOAD, f"{output}/{LEAD_LOAD.name}", output, clock
    )
    source = _source_after_steps(source, output, f"retry_{LEAD_LOAD.feed.name}")
    promote_won_leads(spark, source, output, clock)
    source = _source_after_steps(source, output, "promote_won_leads")
    order_load_folder = f"{output}/{ORDER_LOAD.name}"
    return lead_retries_df.union(
        retry_quarantine(spark, source, ORDER_LOAD, order_load_folder, output, clock)
    )


def _source_after_steps(source: Source, output: str, *steps: str) -> list[str]:
    if not get_source_folders(source):
        raise ValueError("a job that writes tables takes its input from folders")
    return [*get_source_folders(source), *(f"{output}/{step}" for step in steps)]
