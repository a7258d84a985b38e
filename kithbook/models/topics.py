"""Extract topics from interaction notes.

A topical phrase such as "wants a discount" occurs in many notes and many distinct clauses.
Boilerplate such as "No action needed" is also frequent but always forms the same clause, and a
template such as "Spoke to ..." occurs in nearly every note. Each n-gram of up to three words is
weighted using these three frequencies, and a note's topic is its highest-weighted phrase. All text
is used, there is no fixed vocabulary, and the number of topics is determined by the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithbook.operators.joins import lookup
from kithbook.operators.latest import first_per_key
from kithbook.operators.skew import salted_key
from kithbook.schema import INTERACTIONS
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import Source, read_table

PHRASE_WORDS = 3
KEYWORDS_PER_TOPIC = 3

# Keywords that map extracted topics to broad themes. They do not affect topic extraction.
THEMES = {
    "pricing": (
        "price",
        "pricing",
        "cost",
        "charge",
        "quote",
        "discount",
        "budget",
        "offers",
    ),
    "billing": (
        "bill",
        "billed",
        "invoice",
        "pay",
        "paid",
        "unpaid",
        "receipt",
        "refund",
        "money",
    ),
    "faults": ("error", "fault", "fails", "broken", "slow", "lost", "cannot", "fix"),
    "scheduling": ("date", "deadline", "schedule", "booked", "start", "kick-off"),
    "agreements": ("signed", "terms", "clause", "renewal", "cancel"),
    "feedback": ("pleased", "happy", "recommend", "doubts", "complaint"),
}


def interaction_note_topics(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    themes: Mapping[str, Sequence[str]] = THEMES,
) -> DataFrame:
    """Tag each interaction with a ``topic``, its ``keywords`` and its ``theme``.

    All three are null for notes without words. The published ``topics`` table lists each topic
    with its note count.
    """

    def build(staging: Draft) -> None:
        interactions = read_table(spark, source, INTERACTIONS)
        clause = F.explode_outer(_split_clauses("notes")).alias("clause")
        note_clauses = staging.materialize(interactions.select("id", clause))
        clauses = staging.materialize(
            note_clauses.dropna().groupBy("clause").agg(F.count("*").alias("uses"))
        )
        top_phrases = staging.materialize(
            _select_top_phrases(clauses, interactions.count())
        )
        weighted = lookup(
            note_clauses, top_phrases, salted_key(note_clauses, "clause"), "left"
        )
        notes = staging.materialize(
            first_per_key(weighted, ["id"], F.desc("weight"), F.col("clause"))
        )
        topics = staging.write("topics", _summarize_topics(notes, themes))
        topic_labels = topics.select("topic", "keywords", "theme")
        tags = lookup(
            notes.select("id", "topic"),
            topic_labels,
            salted_key(notes, "topic"),
            "left",
        )
        staging.write("tags", tags)

    folder = run_step(
        spark,
        "interaction_note_topics",
        source,
        output,
        [INTERACTIONS],
        build,
        themes=themes,
    )
    return read_output(spark, folder, "tags")


def _split_clauses(text_col: str) -> Column:
    """Split text into distinct lowercase clauses at punctuation, digits and line breaks."""
    pattern = r"""\p{L}(?:[\p{L}\p{M} '"#-]*[\p{L}\p{M}])?"""
    return F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(pattern), 0))


def _tokenize(clause_col: str) -> Column:
    return F.regexp_extract_all(clause_col, F.lit(r"\p{L}[\p{L}\p{M}'-]*"), 0)


def _is_stop_word(word: Column) -> Column:
    return word.isin(
        sorted(set(StopWordsRemover.loadDefaultStopWords("english")) - {"cannot"})
    )


def _explode_content_words(clauses: DataFrame) -> DataFrame:
    """Return one row per clause and distinct ``word``, excluding stop words."""
    words = clauses.withColumn("word", F.explode(F.array_distinct(_tokenize("clause"))))
    return words.filter(~_is_stop_word(F.col("word")))


def _explode_phrases(clauses: DataFrame) -> DataFrame:
    """Return one row per n-gram (``topic``) in each clause, with its ``size`` in words."""
    words, size = F.col("words"), F.col("size")

    def build_ngram(first_word: Column, start: Column) -> Column:
        topic = F.concat_ws(" ", F.slice(words, start + 1, size))
        return F.struct(
            start.alias("start"), first_word.alias("first_word"), topic.alias("topic")
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))
    return (
        clauses.select("number", "uses", _tokenize("clause").alias("words"))
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(PHRASE_WORDS))))
        .select(
            "number", "uses", "size", F.inline(F.transform(first_words, build_ngram))
        )
    )


def _select_top_phrases(clauses: DataFrame, note_count: int) -> DataFrame:
    """Return each clause's top phrase as ``topic``, with its clause-adjusted ``weight``."""
    # Clauses can be very long, so phrase rows carry a hash instead of the clause text.
    hashed_clauses = clauses.withColumn("number", F.xxhash64("clause"))
    phrases = _explode_phrases(hashed_clauses)
    # Penalise phrases that start with a stop word, like "for the payroll", as they are fragments.
    informativeness = F.col("size") ** 2 * F.when(
        _is_stop_word(F.col("first_word")), 0.01
    ).otherwise(1)
    weights = phrases.groupBy("topic").agg(
        (
            F.log(F.sum("uses") + 0.01) * F.log1p(F.count("*")) * F.max(informativeness)
        ).alias("weight")
    )
    weighted = lookup(
        phrases, weights, salted_key(phrases, "topic", spread_by="number")
    )
    top_phrases = first_per_key(
        weighted, ["number"], F.desc("weight"), F.col("start"), F.col("size")
    )

    words = _explode_content_words(hashed_clauses).drop("clause")
    word_frequencies = words.groupBy("word").agg(
        (F.sum("uses") / max(note_count, 1)).alias("share")
    )
    max_frequencies = (
        lookup(words, word_frequencies, salted_key(words, "word", spread_by="number"))
        .groupBy("number")
        .agg(F.max("share").alias("share"))
    )
    specificity = F.greatest(1 - F.zeroifnull("share"), F.lit(0.001))
    return (
        hashed_clauses.join(top_phrases.select("number", "topic", "weight"), "number")
        .join(max_frequencies, "number", "left")
        .select("clause", "topic", (F.col("weight") * specificity).alias("weight"))
    )


def _summarize_topics(
    notes: DataFrame, themes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each topic's note count and example, with keywords and theme from frequent words."""
    clauses = notes.dropna(subset="topic").groupBy("topic", "clause").count()
    topic_stats = clauses.groupBy("topic").agg(
        F.sum("count").alias("note_count"),
        F.max(F.struct("count", "clause"))["clause"].alias("example"),
    )
    word = F.col("word")
    matches = (F.when(word.isin(*keywords), name) for name, keywords in themes.items())
    theme = F.coalesce(*matches, F.lit(None))
    window = Window.partitionBy("topic").orderBy(
        F.col("theme").isNull(), F.desc("count"), "word"
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word", "theme")))
    words = _explode_content_words(clauses)
    word_counts = words.groupBy("topic", "word").agg(F.sum("count").alias("count"))
    topic_labels = (
        lookup(word_counts, topic_stats.drop("example"), "topic")
        .filter(2 * F.col("count") > F.col("note_count"))
        .withColumn("theme", theme.cast("string"))
        .withColumn("rank", F.row_number().over(window))
        .filter(F.col("rank") <= KEYWORDS_PER_TOPIC)
        .groupBy("topic")
        .agg(
            F.concat_ws(", ", ranked["word"]).alias("keywords"),
            ranked[0]["theme"].alias("theme"),
        )
    )
    return topic_stats.join(topic_labels, "topic", "left").fillna(
        {"keywords": "", "theme": "other"}
    )
