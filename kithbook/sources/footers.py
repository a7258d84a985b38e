"""Validate every Parquet file of a table against the declared schema, on the executors.

Schema merging detects type conflicts, but not columns missing from only some files. To find those
files, each column is read with a sentinel as its default and filtered on that value. The sentinel
is outside the normal data range, so footer statistics let Spark skip all other files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kithbook.operators.joins import union_all
from kithbook.schema import DATE, ID, TIMESTAMP, MONEY, TEXT, Field, Table

_SENTINEL_VALUES = {
    ID: str(1 - 2**63),
    TEXT: "\U0010ffff",
    MONEY: "-99999999.99",
    DATE: "9999-12-30",
    TIMESTAMP: "9999-12-30 00:00:00Z",
}
_MAX_EXAMPLES = 3


def find_file_schema_differences(
    spark: SparkSession, table: Table, path: str
) -> list[str]:
    """Return sample schema mismatches across a table's files, assuming one file is valid."""
    try:
        spark.read.option("mergeSchema", True).parquet(path)
    except Exception as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return [f"the files of {table.name} hold a column in different types"]
    missing_df = union_all(
        _find_files_missing_column(spark, path, field) for field in table.fields
    )
    return [
        f"{table.name}.{name} is missing in {file}"
        for name, file in missing_df.take(_MAX_EXAMPLES)
    ]


def _find_files_missing_column(
    spark: SparkSession, path: str, field: Field
) -> DataFrame:
    sentinel_sql = f"CAST('{_SENTINEL_VALUES.get(field.data_type, 0)}' AS {field.data_type.simpleString()})"

    def find_files_with_sentinel(metadata: dict) -> DataFrame:
        column = StructField(field.name, field.data_type, metadata=metadata)
        df = spark.read.schema(StructType([column])).parquet(path)
        return df.filter(F.col(field.name) == F.expr(sentinel_sql)).select(
            "_metadata.file_path"
        )

    # Files that actually contain the sentinel appear in both reads, so subtracting excludes them.
    missing_df = find_files_with_sentinel({"EXISTS_DEFAULT": sentinel_sql}).subtract(
        find_files_with_sentinel({})
    )
    return missing_df.select(F.lit(field.name).alias("column"), "file_path")
