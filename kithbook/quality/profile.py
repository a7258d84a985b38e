"""Column-level profiling of the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.operators.joins import union_all
from kithbook.schema import STORED_TABLES, Table
from kithbook.sources.tables import Source, read_table, verify_tables


def table_scan(
    spark: SparkSession, source: Source, tables: Sequence[Table] = STORED_TABLES
) -> DataFrame:
    """Return the data type, row count and null count of each declared column.

    Raises ``SchemaMismatch`` if a declared column is missing or has a different type.
    """
    verify_tables(spark, source, *tables)
    return union_all(
        _profile_columns(read_table(spark, source, table), table) for table in tables
    )


def _profile_columns(df: DataFrame, table: Table) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("_rows"),
        *(F.count(name).alias(name) for name in table.columns),
    )
    column_profiles = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.data_type.simpleString()).alias("data_type"),
            F.lit(field.required).alias("is_required"),
            F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col(field.name)).alias("null_count"),
        )
        for field in table.fields
    ]
    return counts.select(F.inline(F.array(*column_profiles)))
