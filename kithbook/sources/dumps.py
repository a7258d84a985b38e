"""Import and export the stored tables as CSV dumps for exchange with a SQL database.

The dialect matches ``COPY ... WITH (FORMAT csv, HEADER)``: quotes are escaped by doubling, values
may span lines, an empty field is null and ``""`` is an empty string. A table may be a single file
of any size or a folder of files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.concurrency import run_concurrently
from kithbook.operators.joins import count_rows_per_table
from kithbook.schema import STORED_TABLES, Field, Table
from kithbook.sources.publishing import (
    Draft,
    fingerprint_paths,
    resolve_output_folder,
    publish,
    run_step,
)
from kithbook.sources.records import read_records
from kithbook.sources.tables import SchemaMismatch, Source, read_table

_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"header": True, "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"}
_READ_OPTIONS = {
    "mode": "FAILFAST",
    # Spark reads its null marker as null even when quoted. Database text cannot contain NUL, so
    # this marker keeps empty strings distinct from empty (null) fields.
    "nullValue": "\0",
}


def export_dumps(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each stored table as a ``<table>.csv`` folder and return per-table row counts."""

    def export_table(staging: Draft, table: Table) -> None:
        writer = read_table(spark, source, table).write.options(
            **_CSV_DIALECT, **_WRITE_OPTIONS
        )
        writer.csv(_dump_path(staging.path, table))

    def build(staging: Draft) -> None:
        run_concurrently(
            spark, [partial(export_table, staging, table) for table in STORED_TABLES]
        )

    run_step(spark, "export_dumps", source, output, STORED_TABLES, build)
    return count_rows_per_table(
        {table.name: read_table(spark, source, table) for table in STORED_TABLES}
    )


def import_dumps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each ``<table>.csv`` file or folder as Parquet and return per-table row counts.

    The import fails and publishes nothing if a header does not match the declared columns or a
    value cannot be cast to its declared type.
    """

    def import_table(staging: Draft, table: Table) -> None:
        records = read_records(spark, _dump_path(source, table), staging)
        staging.write(table.name, _parse_records(records, table))

    def build(staging: Draft) -> None:
        run_concurrently(
            spark, [partial(import_table, staging, table) for table in STORED_TABLES]
        )

    folder = f"{resolve_output_folder(spark, source, output)}/import_dumps"
    fingerprints = fingerprint_paths(
        spark, [_dump_path(source, table) for table in STORED_TABLES]
    )
    publish(spark, folder, build, {"inputs": fingerprints})
    return count_rows_per_table(
        {table.name: read_table(spark, folder, table) for table in STORED_TABLES}
    )


def _dump_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.csv"


def _parse_records(records: DataFrame, table: Table) -> DataFrame:
    is_header = F.col("line") == 1
    normalized_header = F.lower(F.regexp_replace("record", '["\r]', ""))
    if invalid_headers := records.filter(
        is_header & (normalized_header != ",".join(table.columns))
    ).take(1):
        raise SchemaMismatch(
            f"the header does not conform to {table.name}: {invalid_headers[0].record}"
        )
    string_schema = ", ".join(f"{name} string" for name in table.columns)
    fields = F.from_csv("record", string_schema, _CSV_DIALECT | _READ_OPTIONS)
    parsed_df = records.filter(~is_header & (F.col("record") != "")).select(
        F.inline(F.array(fields))
    )
    return parsed_df.select(*(_cast_field(table, field) for field in table.fields))


def _cast_field(table: Table, field: Field) -> Column:
    raw_value = F.col(field.name)
    error_message = F.concat(
        F.lit(f"{table.name}.{field.name} cannot hold: "), raw_value
    )
    cast_value = F.coalesce(
        raw_value.try_cast(field.data_type), F.raise_error(error_message)
    )
    return F.when(raw_value.isNotNull(), cast_value).alias(field.name)
