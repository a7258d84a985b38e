import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithbook.models import recommendations, sql
from kithbook.models.channels import missing_channel_model, predict_channels
from kithbook.models.churn import customer_churn_model
from kithbook.models.lead_wins import lead_win_model, score_leads
from kithbook.models.recommendations import service_recommendations
from kithbook.models.segments import customer_segments
from kithbook.models.spend import CUTOFF, customer_spend_forecast, forecast_spend
from kithbook.models.topics import interaction_note_topics
from kithbook.operators.skew import salted_key
from kithbook.schema import CHANNELS, LEADS, ORDERS, STORED_TABLES
from kithbook.sources.publishing import read_json, read_output
from kithbook.sources.tables import read_table
from kithbook.sources.workspace import materialize
from tests.support import (
    assert_matches_sql,
    at,
    collect_row_counts,
    collect_rows,
    run_sql,
    settings,
)


def _roc_auc(scores, labels):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


def _read_stored_tables(spark, source):
    return {table.name: read_table(spark, source, table) for table in STORED_TABLES}


def test_lead_model_outperforms_lead_score_baseline_on_test_split(
    spark, large_sample, output
):
    scores_df = lead_win_model(spark, large_sample, output)
    leads_df = read_table(spark, large_sample, LEADS).withColumnRenamed("id", "lead_id")
    scored_pdf = scores_df.join(leads_df, "lead_id").toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    is_won = scored_pdf.stage == "Won"
    auc = _roc_auc(test_pdf.win_probability, is_won[test_pdf.index])
    baseline_auc = _roc_auc(
        test_pdf.lead_score.map({"Hot": 2, "Warm": 1, "Cold": 0}),
        is_won[test_pdf.index],
    )
    assert auc > baseline_auc + 0.03
    baseline_brier = (
        (is_won[scored_pdf.split == "train"].mean() - is_won[test_pdf.index]) ** 2
    ).mean()
    assert (
        (test_pdf.win_probability - is_won[test_pdf.index]) ** 2
    ).mean() < baseline_brier

    model_dir = f"{output}/lead_win_model"
    assert read_json(spark, model_dir, "quality")["roc_auc"] == pytest.approx(
        auc, abs=0.001
    )
    assert collect_row_counts(
        score_leads(spark, large_sample, model_dir)
    ) == collect_row_counts(scores_df.drop("split"))


def test_lead_scores_ignore_test_labels_and_future_interactions(spark, sample):
    tables = _read_stored_tables(spark, sample)
    is_test_period = F.col("created_at") >= at("2024-07-01")
    last_lead_df = (
        tables["leads"]
        .groupBy("contact_id")
        .agg(F.max("created_at").alias("last_lead"))
    )
    tables["leads"] = tables["leads"].withColumn(
        "stage", F.when(is_test_period, "Lost").otherwise(F.col("stage"))
    )
    tables["interactions"] = (
        tables["interactions"]
        .join(last_lead_df, "contact_id")
        .where("received_at < last_lead")
    )
    scores_before, scores_after = (
        dict(collect_rows(lead_win_model(spark, source), "lead_id", "win_probability"))
        for source in (sample, tables)
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-5)


def test_lead_model_is_robust_to_high_volume_contact(spark, sample, output):
    tables = _read_stored_tables(spark, sample)
    lead_values = {
        "contact_id": F.lit(-1),
        "lead_score": F.lit("Cold"),
        "stage": F.lit("Won"),
    }
    tables["leads"] = tables["leads"].unionByName(
        spark.range(-1500, 0).withColumns(lead_values), True
    )
    lead_win_model(spark, tables, output)
    metrics = read_json(spark, f"{output}/lead_win_model", "quality")
    assert metrics["roc_auc"] > metrics["roc_auc_of_lead_score"] + 0.03


def test_rare_lead_source_affects_score(spark, tables):
    outcomes = [(f"fair {n % 40}", ("Won", "Lost")[n // 40 % 2]) for n in range(800)]
    outcomes += [("rare", "Won")] * 8
    leads = [
        {"contact_id": n, "source": s, "stage": stage}
        for n, (s, stage) in enumerate(outcomes)
    ]
    scores = dict(
        collect_rows(
            lead_win_model(spark, tables(leads=leads)), "lead_id", "win_probability"
        )
    )
    assert scores[808] > scores[1] + 0.1


def test_lead_model_fits_small_dataset_and_flags_constant_fallback(
    spark, tables, tmp_path
):
    won = {"lead_score": "Hot", "stage": "Won"}
    lost = {"lead_score": "Cold", "stage": "Lost"}
    for name, leads, is_constant in [
        ("both", [won, won, lost], False),
        ("one", [won, won], True),
    ]:
        lead_win_model(spark, tables(leads=leads), str(tmp_path / name))
        metrics = read_json(spark, f"{tmp_path}/{name}/lead_win_model", "quality")
        assert metrics["is_constant"] == is_constant


def test_predicts_churn_without_label_leakage(spark, sample, output):
    scores_pdf = (
        customer_churn_model(spark, sample, output).toPandas().set_index("customer_id")
    )
    auc = _roc_auc(scores_pdf.churn_probability, scores_pdf.is_churned)
    assert auc >= 0.8
    assert scores_pdf.churn_probability.mean() == pytest.approx(
        scores_pdf.is_churned.mean(), abs=0.05
    )
    metrics = read_json(spark, f"{output}/customer_churn_model", "quality")
    assert metrics["roc_auc"] == pytest.approx(auc, abs=0.001)

    churned_id = int(scores_pdf[scores_pdf.is_churned].churn_probability.idxmax())
    tables = _read_stored_tables(spark, sample)
    tables["customers"] = tables["customers"].withColumn(
        "status", F.when(F.col("id") == churned_id, "Active").otherwise(F.col("status"))
    )
    rescored = (
        customer_churn_model(spark, tables)
        .where(F.col("customer_id") == churned_id)
        .first()
    )
    assert not rescored.is_churned
    assert rescored.churn_probability == pytest.approx(
        scores_pdf.churn_probability[churned_id], abs=1e-5
    )


def test_forecast_outperforms_previous_quarter_baseline(spark, large_sample, output):
    forecast_df = customer_spend_forecast(spark, large_sample, output)
    totals_pdf = forecast_df.toPandas().astype(float)
    mae = (totals_pdf.predicted_total - totals_pdf.actual_total).abs().mean()
    assert mae < (totals_pdf.previous_total - totals_pdf.actual_total).abs().mean()
    assert totals_pdf.predicted_total.rank().corr(totals_pdf.actual_total.rank()) >= 0.2
    assert totals_pdf.predicted_total.sum() == pytest.approx(
        totals_pdf.actual_total.sum(), rel=0.3
    )

    model_dir = f"{output}/customer_spend_forecast"
    assert read_json(spark, model_dir, "quality")[
        "mean_absolute_error"
    ] == pytest.approx(mae)
    rescored_df = forecast_spend(spark, large_sample, model_dir, CUTOFF)
    assert collect_row_counts(rescored_df) == collect_row_counts(
        forecast_df, *rescored_df.columns
    )


def test_forecast_ignores_orders_on_or_after_cutoff(spark, sample):
    pre_cutoff_df = read_table(spark, sample, ORDERS).where(
        F.col("created_at") < CUTOFF
    )
    full_forecast, pre_cutoff_forecast = (
        collect_row_counts(
            customer_spend_forecast(spark, source), "customer_id", "predicted_total"
        )
        for source in (sample, {ORDERS.name: pre_cutoff_df})
    )
    assert pre_cutoff_forecast == full_forecast


def test_predicts_channel_from_note_text(spark, sample, output):
    predictions_pdf = missing_channel_model(spark, sample, output).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    accuracy = (test_pdf.channel == test_pdf.predicted_channel).mean()
    assert accuracy >= test_pdf.channel.value_counts(normalize=True).max() + 0.2
    assert (
        not predictions_pdf[predictions_pdf.split == "unlabelled"]
        .channel.isin(CHANNELS)
        .any()
    )

    model_dir = f"{output}/missing_channel_model"
    assert read_json(spark, model_dir, "quality")["accuracy"] == pytest.approx(accuracy)
    # Synthetic note for this test.
    note_df = spark.createDataFrame(
        [("Left a voicemail about the audit",)], "notes string"
    )
    assert predict_channels(note_df, model_dir).first().predicted_channel == "Phone"


def _split_purchases(spark, source):
    train = defaultdict(set)
    holdout = defaultdict(set)
    orders_df = read_table(spark, source, ORDERS).select(
        "customer_id", "description", "created_at"
    )
    for customer_id, description, created_at in collect_rows(orders_df.dropna()):
        if service := description.strip(" ").lower():
            (train if created_at < at("2024-07-01") else holdout)[customer_id].add(
                service
            )
    return train, holdout


def _collect_recommendations(df):
    recommended = defaultdict(list)
    for customer_id, rank, service in sorted(collect_rows(df)):
        recommended[customer_id].append(service)
        assert rank == len(recommended[customer_id])
    return recommended


def test_recommends_up_to_five_unpurchased_services_per_buyer(spark, any_tables):
    train, _ = _split_purchases(spark, any_tables)
    catalogue = set().union(*train.values())
    recommended = _collect_recommendations(service_recommendations(spark, any_tables))
    assert set(recommended) <= set(train)
    for customer_id, purchased in train.items():
        services = recommended[customer_id]
        assert set(services) <= catalogue - purchased
        assert len(set(services)) == len(services) == min(5, len(catalogue - purchased))


@pytest.mark.parametrize(
    "names", ["description", "md5(nullif(lower(trim(description)), ''))"]
)
def test_recommendations_outperform_best_seller_baseline(spark, sample, output, names):
    orders_df = read_table(spark, sample, ORDERS).withColumn(
        "description", F.expr(names)
    )
    sample = {ORDERS.name: orders_df}
    train, holdout = _split_purchases(spark, sample)
    buyer_counts = Counter(
        service for purchased in train.values() for service in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda service: (-buyer_counts[service], service)
    )
    recommended = _collect_recommendations(
        service_recommendations(spark, sample, output)
    )
    hits = sum(len(holdout[buyer].intersection(recommended[buyer])) for buyer in train)
    baseline_hits = sum(
        len(
            holdout[buyer].intersection(
                [s for s in best_sellers if s not in purchased][:5]
            )
        )
        for buyer, purchased in train.items()
    )
    assert hits >= 1.5 * baseline_hits
    metrics = read_json(spark, f"{output}/service_recommendations", "quality")
    assert metrics == {"hits": hits, "best_seller_hits": baseline_hits}


def test_skewed_customer_purchases_are_spread_across_partitions(spark, as_if_large):
    columns = ("1L AS customer_id", "string(id) AS service", "1 AS orders")
    history_df = materialize(spark.range(4_000).selectExpr(*columns))
    cohorts_df = recommendations._assign_cohorts(history_df, 3)
    join_key = salted_key(history_df, "customer_id", spread_by="service")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pairs_df = recommendations._explode_by_cohort(history_df, cohorts_df, join_key)
        partition_sizes = collect_row_counts(pairs_df, F.spark_partition_id())
    assert partition_sizes.total() == 4_000 * 4
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_segments_are_compact_and_match_nearest_centroid(spark, sample, output):
    buyers_pdf = customer_segments(spark, sample, output).toPandas()
    log_rfm = np.log1p(
        buyers_pdf[["recency_days", "order_count", "order_total"]].astype(float).clip(0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(buyers_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
    assert (
        sq_distances[buyers_pdf.index, buyers_pdf.segment].sum()
        <= 0.4 * (features.values**2).sum()
    )

    profiles_df = read_output(spark, f"{output}/customer_segments", "segment_profiles")
    for segment, size, centroid in collect_rows(
        profiles_df, "segment", "size", "mean_point"
    ):
        assert size == (buyers_pdf.segment == segment).sum()
        assert centroid == pytest.approx(list(centroids.loc[segment]))


def test_topics_reflect_subject_and_ignore_boilerplate(spark, tables, output):
    # Synthetic notes built from a subject, filler words and uninformative boilerplate.
    theme_by_subject = {
        "would like a lower price on": "pricing",
        "has not yet paid the bill for": "billing",
        "keeps getting an error from": "faults",
        "needs more parking space near": "other",
    }
    pick = random.Random(0).choice
    fillers = [
        a + b + c for a in "bdgk" for b in ("al", "or", "um", "ix") for c in "aeiou"
    ]
    subjects = [pick(list(theme_by_subject)) for _ in range(3000)]
    notes = [
        f"{pick(['Rang them', 'Long mail to the whole team'])}: {subject} {pick(fillers)} "
        f"{pick(fillers)}. {pick(['No action needed', 'Will check again next week'])}."
        for subject in subjects
    ]
    source = tables(
        interactions=[{"notes": text} for text in [*notes, None, "", "123"]]
    )
    tags = sorted(
        collect_rows(
            interaction_note_topics(spark, source, output), "id", "topic", "theme"
        )
    )
    assert [tag[1:] for tag in tags[-3:]] == [(None, None)] * 3
    n_correct = sum(
        theme == theme_by_subject[subject]
        for subject, (_, _, theme) in zip(subjects, tags)
    )
    assert n_correct >= 0.95 * len(subjects)
    topics_df = read_output(spark, f"{output}/interaction_note_topics", "topics")
    assert len(theme_by_subject) <= topics_df.count() <= 2 * len(theme_by_subject)


# Synthetic note subjects and their expected themes, used by the tests below.
THEME_BY_NOTE = {
    "The invoice is still unpaid": "billing",
    "Asked for a lower price": "pricing",
    "The export ends with an error": "faults",
}


def _predict_themes(spark, tables, notes):
    tags_df = interaction_note_topics(
        spark, tables(interactions=[{"notes": text} for text in notes])
    )
    return [theme for _, theme in sorted(collect_rows(tags_df, "id", "theme"))]


def _generate_random_words(count):
    rng = random.Random(count)
    return ["".join(rng.choices("bdgklmaeiou", k=8)) for _ in range(count)]


@pytest.mark.parametrize("people", [4, 600])
def test_subject_repeated_verbatim_forms_topic(spark, tables, people):
    pick = random.Random(1).choice
    names = _generate_random_words(people)
    subjects = [pick(list(THEME_BY_NOTE)) for _ in range(3_000)]
    notes = [
        f"{subject}. Spoke to {pick(names)} {pick(names)}." for subject in subjects
    ]
    assert _predict_themes(spark, tables, notes) == [
        THEME_BY_NOTE[subject] for subject in subjects
    ]


def test_detects_rare_subject_in_large_vocabulary(spark, tables):
    rng = random.Random(2)
    vocabulary = _generate_random_words(5_000)
    notes = [" ".join(rng.choices(vocabulary, k=12)) for _ in range(4_000)]
    assert _predict_themes(spark, tables, [*THEME_BY_NOTE] * 3 + notes)[:3] == list(
        THEME_BY_NOTE.values()
    )


MODEL_INVARIANTS = {
    lead_win_model: (sql.LEAD_SPLITS, "win_probability BETWEEN 0 AND 1"),
    customer_churn_model: (sql.CHURN_LABELS, "churn_probability BETWEEN 0 AND 1"),
    customer_spend_forecast: (
        sql.QUARTERS_AROUND_CUTOFF,
        "predicted_total BETWEEN 0 AND 1e18",
    ),
    missing_channel_model: (sql.NOTES_TO_PREDICT, f"predicted_channel IN {CHANNELS}"),
    customer_segments: (sql.BUYER_RFM_METRICS, "segment BETWEEN 0 AND 4"),
    interaction_note_topics: (sql.INTERACTIONS_TO_TAG, "isnull(topic) = isnull(theme)"),
}
SINGLE_ROW_TABLES = {
    "contacts": [{}],
    "leads": [{"stage": "Won"}],
    "customers": [{}],
    "customer_orders": [{"description": "Audit", "created_at": "2024-01-01"}],
    "interactions": [{"notes": "Hello"}],
}


@pytest.mark.parametrize("which", ["sample", "awkward", "empty", "one of each"])
@pytest.mark.parametrize("model", MODEL_INVARIANTS)
def test_models_score_every_row_regardless_of_training_size(
    spark, request, tables, which, model
):
    expected_sql, is_valid = MODEL_INVARIANTS[model]
    source = (
        tables(**SINGLE_ROW_TABLES)
        if which == "one of each"
        else request.getfixturevalue(which)
    )
    expected_columns, _ = run_sql(expected_sql, source)
    valid_df = model(spark, source).where(is_valid)
    assert_matches_sql(valid_df.select(expected_columns), expected_sql, source)
