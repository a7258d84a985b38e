"""Five-stage pipeline that converts raw documents into packed training tokens.

Each stage consumes the full output of the previous stage. Results are materialized as Parquet in
the shared directory, so losing an executor requires recomputing at most one stage.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.llm.corpus import read_documents
from kithbook.llm.near_duplicates import drop_near_duplicates
from kithbook.llm.packing import assemble_sequences, pack_pieces
from kithbook.llm.pseudonyms import pseudonymize_documents
from kithbook.llm.quality_rules import filter_by_quality_rules
from kithbook.llm.queries import get_pseudonym_secret, tokenize_into_pieces
from kithbook.llm.repeats import strip_repeated_text
from kithbook.session import build_session
from kithbook.sources.workspace import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality_rules(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of at least 200 bytes and recompute ``n_chars``.

    All rows are kept, even if no text remains. Null text becomes an empty string.
    """
    return strip_repeated_text(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows and their text lengths."""
    return pseudonymize_documents(docs, get_pseudonym_secret(spark))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence.

    Null or empty text yields a single separator token. Duplicate rows are packed individually.
    """
    packed_df = pack_pieces(tokenize_into_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", keep_one_per_class),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory. An empty corpus yields no rows."""
    df = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into padded training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = build_session("kithbook corpus")
    assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
