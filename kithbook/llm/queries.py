"""Queries that run each operator with production parameters on a full table in a corpus folder."""

from __future__ import annotations

import warnings
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.llm.bpe import BytePairCodec
from kithbook.llm.corpus import empty_if_null, read_documents, read_labels, read_pages
from kithbook.llm.examples import sample_examples, is_held_out
from kithbook.llm.extraction import extract_main_text
from kithbook.llm.near_duplicates import jaccard_classes
from kithbook.llm.packing import split_into_pieces, pack_pieces
from kithbook.llm.pseudonyms import pseudonymize
from kithbook.llm.quality_classifier import train_quality_model
from kithbook.llm.quality_rules import BASE_THRESHOLDS, assess_quality
from kithbook.llm.repeats import remove_repeats
from kithbook.llm.tokens import load_tokenizer, token_count, vocabulary_file
from kithbook.llm.toxicity import train_toxicity_model

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# Spark redacts the value of any config key with "secret" in its name.
SECRET_CONFIG_KEY = "spark.kithbook.pseudonymSecret"
_DEMO_SECRET = "for trials only"


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret, or warn and fall back to a public, demo-only secret."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is unset, so anyone can undo the pseudonyms",
            stacklevel=2,
        )
    return secret or _DEMO_SECRET


def tokenize_into_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of token ``ids`` that fit in a sequence, each with a checksum."""
    encode = load_tokenizer(
        documents.sparkSession, vocabulary_file("byte_bpe_50k.json")
    )
    return split_into_pieces(documents, encode("text")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(tokenize_into_pieces(read_documents(spark, folder)).drop("ids"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_classes(read_documents(spark, folder))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, whether it passes the quality rules, and any failed rules."""
    assessed = read_documents(spark, folder).select(
        "doc_id", assess_quality("text").alias("rules")
    )
    counts = F.col("rules.counts")
    base_counts = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed.select(
        "doc_id",
        *(counts[name].alias(name) for name in base_counts),
        (
            ~reduce(and_, (threshold.holds(counts) for threshold in BASE_THRESHOLDS))
        ).alias("base_failed"),
        (F.size("rules.failed") == 0).alias("kept"),
        F.array_join("rules.failed", ",").alias("failed_rules"),
    )


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text, replacement count and replaced PII types."""
    result = pseudonymize("text", get_pseudonym_secret(spark)).alias("result")
    return (
        read_documents(spark, folder)
        .select("doc_id", result)
        .select(
            "doc_id",
            "result.text",
            F.size("result.kinds").cast("bigint").alias("n_replaced"),
            F.array_join(F.sort_array(F.array_distinct("result.kinds")), ",").alias(
                "kinds"
            ),
        )
    )


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    codec = BytePairCodec(spark, vocabulary_file("byte_bpe_50k.tiktoken"))
    round_trips = read_documents(spark, folder).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return round_trips.select(
        "doc_id",
        token_count("trip.ids").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier, excluding held-out labels, and score every document."""
    documents = read_documents(spark, folder)
    model = train_quality_model(
        sample_examples(documents, read_labels(spark, folder), "quality")
    )
    return _predict_labels(documents, model.score(spark, "text"), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier, excluding held-out labels, and score every document."""
    documents = read_documents(spark, folder)
    model = train_toxicity_model(
        sample_examples(documents, read_labels(spark, folder), "toxic")
    )
    return _predict_labels(documents, model.score(spark, "text"), TOXICITY_THRESHOLD)


def _predict_labels(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_pages(spark, folder))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining bytes."""
    n_bytes = F.octet_length(empty_if_null("text")).cast("bigint")
    return remove_repeats(
        read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
