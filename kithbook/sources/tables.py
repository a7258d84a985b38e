"""Resolve table paths and read tables.

A *source* specifies where to read tables from. It is one of:

* a folder containing ``<table>.parquet`` files or directories;
* a list of such folders, where later folders replace or append to tables in earlier ones. This
  lets a job read its input together with the output of its previous steps;
* a mapping from table name to DataFrame, for data loaded from anywhere else.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithbook.concurrency import run_concurrently
from kithbook.schema import ALL_TABLES, Table
from kithbook.sources import storage
from kithbook.sources.footers import find_file_schema_differences

Source = str | os.PathLike | Sequence[str] | Mapping[str, DataFrame]

MANIFEST = "_manifest"


class SchemaMismatch(ValueError):
    """A declared column is missing from a table or has the wrong type."""


def dataset_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a manifest, which marks it as a completed step's output."""
    return storage.exists(spark, f"{folder}/{MANIFEST}.json")


def get_source_folders(source: Source) -> list[str]:
    """Return a source's folders, oldest first, or an empty list for a DataFrame mapping."""
    if isinstance(source, Mapping):
        return []
    if isinstance(source, str | os.PathLike):
        return [os.fspath(source)]
    return [os.fspath(folder) for folder in source]


def get_increment_name(table: Table) -> str:
    """Return the dataset name used to append rows to a table from earlier folders."""
    return f"{table.name}.more"


def resolve_table_paths(spark: SparkSession, source: Source, table: Table) -> list[str]:
    """Return the path of a table's latest full snapshot, followed by any later increments."""
    folders = get_source_folders(source)
    if not folders:
        raise ValueError(f"{table.name} must be read from a folder")
    paths = [dataset_path(folders[0], table.name)]
    for folder in folders[1:]:
        if storage.exists(spark, snapshot_path := dataset_path(folder, table.name)):
            paths = [snapshot_path]
        if storage.exists(
            spark, increment_path := dataset_path(folder, get_increment_name(table))
        ):
            paths.append(increment_path)
    return paths


def has_table(spark: SparkSession, source: Source, table: Table) -> bool:
    if isinstance(source, Mapping):
        return table.name in source
    return storage.exists(spark, resolve_table_paths(spark, source, table)[0])


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table's declared columns. Skips schema inference, so no Spark job is triggered."""
    if isinstance(source, Mapping):
        return source[table.name].select(table.columns)
    return spark.read.schema(table.struct).parquet(
        *resolve_table_paths(spark, source, table)
    )


def read_if_present(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read a table that a previous run may have written, or return an empty DataFrame."""
    if has_table(spark, source, table):
        return read_table(spark, source, table)
    return create_empty_df(spark, table.struct)


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]


def create_views(spark: SparkSession, source: Source) -> None:
    """Register each table in a source as a temporary view of the same name."""
    for table in ALL_TABLES:
        if has_table(spark, source, table):
            read_table(spark, source, table).createOrReplaceTempView(table.name)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def read_with_stored_schema(
    spark: SparkSession, source: Source, table: Table
) -> DataFrame:
    """Read a table with its stored schema, so that a rewrite preserves undeclared columns."""
    if isinstance(source, Mapping):
        return source[table.name]
    dfs = map(spark.read.parquet, resolve_table_paths(spark, source, table))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def find_schema_differences(table: Table, actual_schema: StructType) -> list[str]:
    """Describe missing columns and type mismatches in ``actual_schema``, ignoring extra columns."""
    actual_types = {
        column.name: column.dataType.simpleString() for column in actual_schema
    }
    return [
        f"{table.name}.{field.name} is {actual_types.get(field.name, 'missing')}, "
        f"but declared as {field.data_type.simpleString()}"
        for field in table.fields
        if actual_types.get(field.name) != field.data_type.simpleString()
    ]


def verify_tables(spark: SparkSession, source: Source, *tables: Table) -> None:
    """Raise :class:`SchemaMismatch` if any file does not match its table's declared schema.

    Otherwise Spark would read a missing column as nulls, and a later write would persist them.
    """
    if isinstance(source, Mapping):
        results = [
            find_schema_differences(table, source[table.name].schema)
            for table in tables
        ]
    else:
        datasets = [
            (table, path)
            for table in tables
            for path in resolve_table_paths(spark, source, table)
        ]
        results = run_concurrently(
            spark,
            [
                partial(_find_stored_schema_differences, spark, *dataset)
                for dataset in datasets
            ],
        )
    if any(results):
        raise SchemaMismatch(
            "; ".join(
                difference for differences in results for difference in differences
            )
        )


def _find_stored_schema_differences(
    spark: SparkSession, table: Table, path: str
) -> list[str]:
    df = spark.read.parquet(path)
    differences = find_schema_differences(table, df.schema)
    # A step writes all of a table's files at once with one schema, so checking one is enough.
    if (
        differences
        or is_published(spark, path.rpartition("/")[0])
        or len(df.inputFiles()) < 2
    ):
        return differences
    return find_file_schema_differences(spark, table, path)
