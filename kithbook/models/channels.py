"""Predict an interaction's channel from its notes with a naive Bayes classifier."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithbook.functions.text import words
from kithbook.functions.times import timestamp_literal
from kithbook.schema import CHANNELS, INTERACTIONS
from kithbook.sources.publishing import Draft, read_output, run_step
from kithbook.sources.tables import Source, read_table

TEST_START = datetime(2024, 7, 1, tzinfo=UTC)
# Feature hashing keeps the model size independent of the vocabulary. Most buckets stay empty, so
# add-one smoothing would overwhelm the observed counts.
NUM_HASH_FEATURES = 2**15
SMOOTHING = 0.005


def missing_channel_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    test_from: datetime = TEST_START,
) -> DataFrame:
    """Predict a channel for interactions that have notes but a missing or invalid channel.

    Notes with a valid channel form the training set, except those received at or after
    ``test_from``, which are also scored and serve as the test set.
    """
    label = F.array_position(F.lit(list(CHANNELS)), F.col("channel")) - 1
    split = (
        F.when(F.coalesce(label, F.lit(-1)) < 0, "unlabelled")
        .when(F.col("received_at") >= timestamp_literal(test_from), "test")
        .otherwise("train")
    )

    def build(staging: Draft) -> None:
        with_notes = read_table(spark, source, INTERACTIONS).filter(
            F.col("notes") != ""
        )
        examples = with_notes.filter(split == "train").withColumn("label", label)
        word_counts = _hash_words(
            staging.materialize(_count_words(examples)), F.array("word")
        )
        model = NaiveBayes(smoothing=SMOOTHING, weightCol="count").fit(word_counts)
        model.save(f"{staging.path}/model")

        scored = _predict(model, with_notes.filter(split != "train"))
        columns = ["id", split.alias("split"), "channel", "predicted_channel"]
        predictions = staging.write("predictions", scored.select(columns))
        staging.write_json("quality", _compute_accuracy(predictions))

    output_dir = run_step(
        spark,
        "missing_channel_model",
        source,
        output,
        [INTERACTIONS],
        build,
        test_from=test_from,
    )
    return read_output(spark, output_dir, "predictions")


def predict_channels(df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_channel`` to a DataFrame with a ``notes`` column, using a published model."""
    return _predict(NaiveBayesModel.load(f"{model_dir}/model"), df)


def _hash_words(df: DataFrame, word_list: Column) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, inputCol="words", outputCol="features"
    )
    return hashing_tf.transform(df.withColumn("words", word_list))


def _distinct_words() -> Column:
    """Return each note's distinct words, so a long quoted thread cannot outweigh many short notes."""
    return F.array_distinct(words(F.coalesce("notes", F.lit(""))))


def _count_words(examples: DataFrame) -> DataFrame:
    """Count words per label: sufficient for naive Bayes and much cheaper than one vector per note."""
    occurrences = examples.select("label", F.explode(_distinct_words()).alias("word"))
    # Add an empty placeholder word per channel so every class is in the model at its label index.
    placeholders = examples.sparkSession.range(len(CHANNELS)).withColumn(
        "word", F.lit("")
    )
    return occurrences.union(placeholders).groupBy("label", "word").count()


def _predict(model: NaiveBayesModel, df: DataFrame) -> DataFrame:
    label_only_model = model.setRawPredictionCol("").setProbabilityCol("")
    predictions = label_only_model.transform(_hash_words(df, _distinct_words()))
    channel = F.get(F.lit(list(CHANNELS)), F.col("prediction").cast("int"))
    return predictions.select(*df.columns, channel.alias("predicted_channel"))


def _compute_accuracy(predictions: DataFrame) -> dict:
    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("int"))

    channel = F.col("channel")
    metrics = predictions.filter(F.col("split") == "test").agg(
        F.count("*").alias("rows"),
        fraction_where(channel == F.col("predicted_channel")).alias("accuracy"),
        F.greatest(*(fraction_where(channel == name) for name in CHANNELS)).alias(
            "commonest_channel_share"
        ),
    )
    return metrics.first().asDict()
