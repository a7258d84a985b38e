"""Validate stored tables and pending feeds against their declared constraints.

``row_id`` is the value of a row's first column. Duplicate feed rows count once, except in the
primary key check. Deduplication runs on the violations rather than the input because they are
much smaller.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.concurrency import run_concurrently
from kithbook.functions.money import amount_fault, is_negative_amount
from kithbook.operators.joins import union_all
from kithbook.quality.rules import (
    find_violations,
    is_disallowed,
    find_orphans,
    find_duplicate_values,
)
from kithbook.schema import (
    ALL_TABLES,
    CONTACT_IMPORTS,
    CONTACTS,
    CUSTOMERS,
    FEEDS,
    LEADS,
    ORDER_IMPORTS,
    ORDERS,
    STORED_TABLES,
    Field,
    Table,
    children_of,
)
from kithbook.sources.tables import Source, read_table, read_tables


def _location_columns(table: Table, field: Field) -> dict[str, Column]:
    return {
        "table_name": F.lit(table.name),
        "column_name": F.lit(field.name),
        "row_id": F.col(table.key),
    }


def _values(df: DataFrame, table: Table, column: str) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(table.key).alias("row_id"),
        F.col(column).alias("value"),
    )


def check_not_null(
    spark: SparkSession, source: Source, tables: Sequence[Table] = FEEDS
) -> DataFrame:
    """Find nulls in required columns. Empty strings pass."""
    return union_all(
        find_violations(
            read_table(spark, source, table),
            [
                (F.isnull(f.name), _location_columns(table, f))
                for f in table.fields
                if f.required
            ],
        )
        for table in tables
    ).distinct()


def check_allowed_values(
    spark: SparkSession, source: Source, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Find channels, scores, stages and statuses that are not among the allowed values."""
    violation_dfs = []
    for table in tables:
        checks = [
            (
                is_disallowed(field),
                {**_location_columns(table, field), "value": F.col(field.name)},
            )
            for field in table.fields
            if field.allowed
        ]
        if checks:
            violation_dfs.append(
                find_violations(read_table(spark, source, table), checks)
            )
    return union_all(violation_dfs).distinct()


def check_primary_key(
    spark: SparkSession, source: Source, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Return null or duplicate primary keys with their row counts."""
    return union_all(
        read_table(spark, source, table)
        .groupBy(F.col(table.key).alias("row_id"))
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_id").isNull() | (F.col("row_count") > 1))
        .select(F.lit(table.name).alias("table_name"), "*")
        for table in tables
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored and candidate rows with a duplicate contact email or customer ``contact_id``.

    Contact import rows are candidate contacts, and Won leads are candidate customers.
    """
    contacts, imports, customers, leads = read_tables(
        spark, source, CONTACTS, CONTACT_IMPORTS, CUSTOMERS, LEADS
    )
    values_by_rule = {
        "unique_email": [
            _values(contacts, CONTACTS, "email"),
            _values(imports, CONTACT_IMPORTS, "email").distinct(),
        ],
        "unique_customer_contact": [
            _values(customers, CUSTOMERS, "contact_id"),
            _values(leads.filter(F.col("stage") == "Won"), LEADS, "contact_id"),
        ],
    }
    return union_all(
        find_duplicate_values(union_all(value_dfs), "value", "row_id").select(
            F.lit(rule).alias("rule"),
            "table_name",
            "row_id",
            F.col("value").cast("string"),
            "holders",
        )
        for rule, value_dfs in values_by_rule.items()
    )


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows that reference a nonexistent contact, customer or order.

    All foreign keys to the same table are checked in one join, so each parent is read once.
    """

    def find_orphans_for_parent(parent: Table) -> DataFrame:
        references = union_all(
            _values(read_table(spark, source, table), table, field.name)
            for table, field in children_of(parent)
        )
        return find_orphans(
            references, "value", read_table(spark, source, parent), "row_id"
        )

    parents = filter(children_of, STORED_TABLES)
    return union_all(
        run_concurrently(spark, [partial(find_orphans_for_parent, p) for p in parents])
    ).distinct()


def check_order_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw or stored amounts that are ``not_a_number``, ``out_of_range`` or ``negative``."""
    return _find_invalid_amounts(spark, source, amount_fault(F.col("value")))


def _find_invalid_amounts(
    spark: SparkSession, source: Source, violated_rule: Column
) -> DataFrame:
    orders, imports = read_tables(spark, source, ORDERS, ORDER_IMPORTS)
    stored_negatives = _values(orders.filter(F.col("amount") < 0), ORDERS, "amount")
    return (
        _values(imports, ORDER_IMPORTS, "amount")
        .unionByName(
            stored_negatives.withColumn("value", F.col("value").cast("string"))
        )
        .select("table_name", "row_id", violated_rule.alias("rule"), "value")
        .filter(F.col("rule").isNotNull())
        .distinct()
    )


def check_non_negative(spark: SparkSession, source: Source) -> DataFrame:
    """Find negative amounts, including those that are out of range. Zero passes."""
    return _find_invalid_amounts(
        spark, source, F.when(is_negative_amount(F.col("value")), "negative")
    )


def check_money_range(spark: SparkSession, source: Source) -> DataFrame:
    """Find amounts with over eight integer digits. Extra decimals are rounded, not rejected."""
    return check_order_amounts(spark, source).filter(F.col("rule") == "out_of_range")
