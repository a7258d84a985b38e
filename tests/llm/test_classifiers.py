import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kithbook.llm import recurrent
from kithbook.llm.examples import TrainingExamples, sample_examples
from kithbook.llm.quality_classifier import (
    FtrlConfig,
    extract_sparse_features,
    train_quality_model,
)
from kithbook.llm.queries import quality_scores, toxicity_scores
from kithbook.llm.toxicity import (
    WINDOW_WORDS,
    TrainingConfig,
    split_into_windows,
    train_toxicity_model,
)
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    add_clashing_columns,
    create_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_rows

TRAINERS = [
    train_quality_model,
    lambda examples: train_toxicity_model(examples, TrainingConfig(steps=5)),
]


def _is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_predicts_held_out_labels_on_sample_data(
    spark, large_sample, query, label, threshold
):
    labels_df = spark.read.parquet(f"{large_sample}/labels.parquet").select(
        "doc_id", label
    )
    confusion_counts = Counter()
    for doc_id, held_out, score, predicted, true_label in collect_rows(
        query(spark, large_sample).join(labels_df, "doc_id", "left")
    ):
        assert held_out == _is_held_out(doc_id)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
        confusion_counts[held_out, true_label, predicted] += 1
    for true_label in (0, 1):
        assert (
            confusion_counts[True, true_label, true_label]
            > 9 * confusion_counts[True, true_label, 1 - true_label]
        )


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS, []], ids=["no labels", "no documents"]
)
def test_scores_default_to_one_half_without_training_data(spark, tmp_path, query, rows):
    scored_rows = collect_rows(
        query(spark, write_corpus(tmp_path, rows)), "doc_id", "held_out", "score"
    )
    assert Counter(scored_rows) == Counter(
        (doc_id, _is_held_out(doc_id), 0.5) for doc_id, _ in rows
    )


@pytest.mark.parametrize("train", TRAINERS, ids=["quality", "toxicity"])
def test_trains_on_edge_case_rows_and_scores_each_independently(spark, train):
    documents_df = add_clashing_columns(create_df(spark, EDGE_CASE_DOCUMENTS))
    labels = [
        (doc_id, len(text or "") % 2, None) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    model = train(
        sample_examples(documents_df, create_df(spark, labels, LABEL_SCHEMA), "quality")
    )
    scored_rows = collect_rows(documents_df.select("text", model.score(spark, "text")))
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS)
    for text, score in scored_rows:
        assert score == pytest.approx(
            model.probabilities(pa.array([text or ""]))[0], abs=1e-5
        )


def test_sampling_respects_limits_and_excludes_held_out_and_conflicting_labels(spark):
    documents_df = create_df(
        spark, [(doc_id, f"{doc_id:04}") for doc_id in [*range(200), 7, 7]]
    )
    labels = [(doc_id, doc_id % 2, 0) for doc_id in range(200)] + [
        (1, 0, 0),
        (None, 1, 0),
    ]
    labels = add_clashing_columns(
        create_df(spark, [*labels, (7, None, 0), (7, 1, 0)], LABEL_SCHEMA)
    )
    examples = sample_examples(documents_df, labels, "quality")
    assert sorted(zip(map(int, examples.texts.to_pylist()), examples.labels)) == [
        (doc_id, doc_id % 2)
        for doc_id in range(200)
        if not _is_held_out(doc_id) and doc_id != 1
    ]
    assert len(sample_examples(documents_df, labels, "quality", max_rows=5).texts) == 10
    assert (
        len(sample_examples(documents_df, labels, "quality", max_bytes=13).texts) == 6
    )


def test_single_ftrl_step_matches_closed_form():
    texts = pa.array(["a b"])
    config = FtrlConfig(alpha=1, beta=1, l1=0.1, l2=1, epochs=1)
    feature_indices, values, _ = extract_sparse_features(texts)
    assert values == pytest.approx([3**-0.5] * 3)
    gradient = 0.5 * 3**-0.5
    weights = train_quality_model(
        TrainingExamples(texts, np.array([1]), 0.75), config
    ).weights
    assert weights[feature_indices] == pytest.approx(
        [(gradient - 0.1) / (2 + gradient)] * 3
    )
    assert np.count_nonzero(weights) == 3


def test_rnn_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=weight.shape) for name, weight in initial_weights.items()
    }
    inputs = rng.normal(size=(4, 3, 5))
    d_logits = rng.normal(size=5)
    trace = recurrent.forward(weights, inputs, keep_steps=True)
    gradients, d_inputs = recurrent.backward(weights, trace, d_logits)
    for values, gradient in [
        *zip(weights.values(), gradients.values()),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            delta = (
                recurrent.forward(weights, inputs).logits - trace.logits
            ) @ d_logits
            values[index] -= 1e-6
            assert delta / 1e-6 == pytest.approx(gradient[index], abs=1e-4)


@pytest.mark.parametrize("words", [1, 32, 33, 56, 57, 500])
def test_overlapping_windows_cover_every_word(words):
    windows = split_into_windows(
        pa.array([" ".join(f"w{i}" for i in range(words))])
    ).words
    assert set(windows.ravel()) - {-1} == set(range(words))
    assert (np.diff(windows[0]) < WINDOW_WORDS).all()


def test_detects_insult_in_unseen_form_and_at_end_of_long_text():
    # "Grobnik" is an insult made up for the test.
    insults = ["", "grobnik", "", "Grobniks!"]
    texts = [
        f"{generate_text(n % 50, n)} {insults[n % 4]} {generate_text(30, -n)}"
        for n in range(1, 801)
    ]
    examples = TrainingExamples(pa.array(texts), np.arange(1, 801) % 2, 0.5)
    model = train_toxicity_model(examples, TrainingConfig(steps=150, batch_bytes=2**13))
    long_text = generate_text(3_000, seed=1_000)
    unseen_texts = [
        long_text,
        f"{long_text} grobnik, grobnik",
        f"{generate_text(40, seed=1_001)} grobnikish",
    ]
    assert (model.probabilities(pa.array(unseen_texts)) > 0.5).tolist() == [
        False,
        True,
        True,
    ]
