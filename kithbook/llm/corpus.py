"""Corpus table readers, document row keys and joins on skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithbook.operators.joins import lookup
from kithbook.operators.skew import salted_key
from kithbook.sources.tables import dataset_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, url string, html string"

ROW_KEY = ["id_key", "text_key"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        dataset_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(dataset_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(dataset_path(data_dir, "pages"))


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def row_key_columns() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns that form a document's composite key.

    The id alone may be null or duplicated, and the text alone would turn duplicate documents into
    a hot key. Rows with the same key have the same text.
    """
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id_key"),
        F.xxhash64(empty_if_null("text")).alias("text_key"),
    ]


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Add the row key and nest the original columns in a ``row`` struct to avoid name clashes."""
    return documents.select(*row_key_columns(), F.struct("*").alias("row"))


def limit_per_key(df: DataFrame, max_rows: int) -> DataFrame:
    """Keep up to ``max_rows`` arbitrary rows per key. Spark prunes rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
    return (
        df.withColumn("turn", row_number).filter(F.col("turn") <= max_rows).drop("turn")
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Join to a lookup table with one row per key, salting the join key to handle skew.

    Text is skewed at every scale, so the join also allows AQE to split skewed partitions.
    """
    return lookup(df, lookup_df, salted_key(df, join_key, spread_by), splittable=True)
