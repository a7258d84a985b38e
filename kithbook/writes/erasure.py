"""Process contact erasure requests while preserving revenue totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.money import zero_if_null
from kithbook.functions.text import folded
from kithbook.functions.times import DEFAULT_CLOCK
from kithbook.operators.joins import lookup, filter_parents_without_children
from kithbook.operators.skew import salted_key
from kithbook.reports.summaries import (
    activity_by_contact,
    customer_contacts,
    leads_by_contact,
    orders_by_customer,
)
from kithbook.schema import (
    CONTACTS,
    CUSTOMERS,
    ERASURE_REQUESTS,
    ID,
    INTERACTIONS,
    LEADS,
    ORDERS,
    STORED_TABLES,
    Table,
)
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import Source, read_with_stored_schema, read_table
from kithbook.writes.amendments import SchemaChanges
from kithbook.writes.rows import (
    apply_defaults,
    highest_id,
    raise_on_violations,
    update_rows,
    used_ids,
)

# Orders of erased contacts are reassigned to this contact. Its email uses a reserved domain, so it
# cannot collide with a real address.
PLACEHOLDER = {"name": "Erased", "email": "erased@placeholder.invalid"}


def erase_contacts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Delete the contacts matched by erasure requests and return one receipt per request.

    Email matching ignores case and surrounding spaces. Deletes cascade to the contact's
    interactions, leads and customer record. Its orders are reassigned to a single placeholder
    customer, created on first use. All five tables are published together. Earlier output folders
    still contain the deleted rows and must be purged separately.
    """

    def build(staging: Draft) -> None:
        contacts, interactions, leads, customers, orders = (
            read_with_stored_schema(spark, source, table) for table in STORED_TABLES
        )
        requests = read_table(spark, source, ERASURE_REQUESTS)
        requests = staging.materialize(requests.select("request_id", _key()).distinct())
        erased_contacts = staging.materialize(
            contacts.filter(F.col("email") != PLACEHOLDER["email"])
            .select(F.col("id").alias("contact_id"), _key())
            .join(requests.select("key").distinct(), "key", "left_semi")
            .join(customer_contacts(customers), "contact_id", "left")
        )
        contact_ids = erased_contacts.select("contact_id")
        customer_ids = erased_contacts.select("customer_id").dropna()
        retained = {
            CONTACTS: filter_parents_without_children(
                contacts, contact_ids, "contact_id"
            ),
            INTERACTIONS: _exclude_contact_rows(contact_ids, interactions),
            LEADS: _exclude_contact_rows(contact_ids, leads),
            CUSTOMERS: filter_parents_without_children(
                customers, customer_ids, "customer_id"
            ),
        }

        def get_or_create_placeholder(table: Table, key: str, values: dict) -> int:
            if (
                existing_row := retained[table]
                .filter(F.col(key) == values[key])
                .first()
            ):
                return existing_row.id
            values = {"id": highest_id(spark, source, table) + 1, **values}
            retained[table] = _append_row(retained[table], table, values, clock)
            return values["id"]

        updated_orders = orders
        if not customer_ids.isEmpty():
            contact_id = get_or_create_placeholder(CONTACTS, "email", PLACEHOLDER)
            new_customer_id = get_or_create_placeholder(
                CUSTOMERS, "contact_id", {"contact_id": contact_id}
            )
            reassignments = customer_ids.withColumn(
                "new_customer_id", F.lit(new_customer_id).cast(ID)
            )
            updated_orders = update_rows(
                orders, reassignments, salted_key(orders, "customer_id"), clock
            )
        written_orders, *_ = staging.write_all(
            {
                ORDERS.name: updated_orders,
                **{table.name: df for table, df in retained.items()},
                "receipts": _build_receipts(
                    requests,
                    _summarize_erased_records(
                        erased_contacts, interactions, leads, orders
                    ),
                ),
                **used_ids(spark, source),
            }
        )
        raise_on_violations(_find_revenue_mismatches(orders, written_orders), ORDERS)

    input_tables = [*STORED_TABLES, ERASURE_REQUESTS]
    folder = run_step(
        spark, "erase_contacts", source, output, input_tables, build, clock=clock
    )
    return read_output(spark, folder, "receipts")


def _key() -> Column:
    return folded("email").alias("key")


def _exclude_contact_rows(contact_ids: DataFrame, df: DataFrame) -> DataFrame:
    return lookup(df, contact_ids, salted_key(df, "contact_id"), "left_anti")


def _append_row(
    df: DataFrame, table: Table, values: dict, clock: datetime
) -> DataFrame:
    literals = [
        F.lit(values[name]).cast(table.field(name).data_type).alias(name)
        for name in values
    ]
    row_df = df.sparkSession.range(1).select(literals)
    filled_df = apply_defaults(row_df, SchemaChanges.of(df).widen(table), clock)
    return df.unionByName(filled_df, allowMissingColumns=True)


def _summarize_erased_records(
    erased_contacts: DataFrame,
    interactions: DataFrame,
    leads: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Aggregate the erased contacts' record counts and order totals by email ``key``."""
    return (
        erased_contacts.join(activity_by_contact(interactions), "contact_id", "left")
        .join(leads_by_contact(leads), "contact_id", "left")
        .transform(lookup, orders_by_customer(orders), "customer_id", "left")
        .groupBy("key")
        .agg(
            F.count("*").alias("contact_count"),
            F.sum("interaction_count").alias("interaction_count"),
            F.sum("lead_count").alias("lead_count"),
            F.count("customer_id").alias("customer_count"),
            F.sum("order_count").alias("order_count"),
            F.sum("total_amount").alias("order_total"),
        )
    )


def _build_receipts(requests: DataFrame, summary_df: DataFrame) -> DataFrame:
    first_requests = requests.groupBy("key").agg(F.min("request_id").alias("first"))
    is_first = F.col("request_id") == F.col("first")
    outcome = (
        F.when(F.col("key").isNull(), "invalid")
        .when(~is_first, "repeat")
        .when(F.col("contact_count").isNull(), "not_found")
        .otherwise("erased")
    )
    *count_cols, total_col = summary_df.drop("key").columns
    join_key = salted_key(requests, "key", spread_by="request_id")
    return lookup(
        requests, first_requests.join(summary_df, "key", "left"), join_key, "left"
    ).select(
        "request_id",
        outcome.alias("outcome"),
        *(
            F.zeroifnull(F.when(is_first, F.col(name))).alias(name)
            for name in count_cols
        ),
        zero_if_null(F.when(is_first, F.col(total_col))).alias(total_col),
    )


def _find_revenue_mismatches(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the statuses whose order count or total amount changed."""
    signed_df = before_df.withColumn("sign", F.lit(-1)).unionByName(
        after_df.withColumn("sign", F.lit(1))
    )
    return (
        signed_df.groupBy("status")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(F.col("sign") * F.col("amount")).alias("total"),
        )
        .filter((F.col("orders") != 0) | (F.col("total") != 0))
    )
