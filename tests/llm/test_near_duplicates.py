from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kithbook.llm import near_duplicates
from kithbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    add_clashing_columns,
    create_df,
    generate_text,
    apply_random_edits,
)
from tests.support import collect_row_counts


def _build_corpus():
    texts = [generate_text(150, seed) for seed in range(20)]
    texts += [apply_random_edits(texts[0], seed % 5, seed) for seed in range(60)]
    texts += [texts[1]] * 40
    revision = generate_text(200, seed=50)
    for seed in range(25):
        texts.append(revision := apply_random_edits(revision, 3, seed))
    shared_passage = generate_text(100, seed=51)
    texts += [f"{shared_passage} {generate_text(30, seed)}" for seed in range(100, 130)]
    # These have 8, 10 and 11 n-grams, each a subset of the next.
    texts += [" ".join(map(str, range(num_words))) for num_words in (12, 14, 15)]
    texts.append(texts[3].replace(" ", "\n"))
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS, (None, texts[2])]


CORPUS = _build_corpus()


def _brute_force_clusters(rows):
    """Return each row's degree in the similarity graph and its cluster as a set of row indices."""
    tokenized_texts = [(text or "").encode().split() for _, text in rows]
    ngram_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    degrees = Counter()
    clusters = [frozenset([i]) for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        intersection_size = len(ngram_sets[a] & ngram_sets[b])
        if 5 * intersection_size >= 4 * (
            len(ngram_sets[a]) + len(ngram_sets[b]) - intersection_size
        ):
            degrees.update([a, b])
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return degrees, clusters


def _lowest_id(cluster):
    return min(
        (CORPUS[i][0] for i in cluster if CORPUS[i][0] is not None), default=None
    )


@pytest.mark.parametrize(
    "block_bytes", [2**22, 30_000], ids=["whole groups", "split groups"]
)
def test_clusters_and_degrees_match_brute_force(spark, as_if_large, block_bytes):
    degrees, clusters = _brute_force_clusters(CORPUS)
    expected = Counter(
        (doc_id, _lowest_id(clusters[i]), len(clusters[i]), degrees[i])
        for i, (doc_id, _) in enumerate(CORPUS)
    )
    documents_df = add_clashing_columns(create_df(spark, CORPUS))
    assert (
        collect_row_counts(jaccard_classes(documents_df, block_bytes=block_bytes))
        == expected
    )


def test_keeps_only_lowest_id_row_per_cluster(spark):
    documents_df = add_clashing_columns(create_df(spark, CORPUS))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (_lowest_id(c),) for c in set(_brute_force_clusters(CORPUS)[1])
    )
    assert collect_row_counts(deduplicated_df, "doc_id", "text") <= Counter(CORPUS)


@pytest.fixture
def without_tiles(monkeypatch):
    def fail_on_verify(tile, similarity):
        raise AssertionError("some texts were compared pair by pair")

    monkeypatch.setattr(near_duplicates, "_verify", fail_on_verify)


def test_computes_degrees_of_near_identical_texts_without_pairwise_comparison(
    spark, without_tiles
):
    original = generate_text(300, seed=60)
    rows = [(doc_id, f"{original} visitor {doc_id // 2}") for doc_id in range(600)]
    clusters_df = jaccard_classes(create_df(spark, rows), block_bytes=30_000)
    assert collect_row_counts(clusters_df) == Counter(
        (doc_id, 0, 600, 599) for doc_id in range(600)
    )


def test_drops_variants_of_one_text_without_pairwise_comparison(spark, without_tiles):
    # Every variant is a near-duplicate of the original, but rarely of another variant.
    original = generate_text(300, seed=61)
    variants = [apply_random_edits(original, 5, seed) for seed in range(200)]
    rows = list(enumerate([original, *variants]))
    deduplicated_df = drop_near_duplicates(create_df(spark, rows), block_bytes=30_000)
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter([(0,)])


def test_empty_input_produces_no_clusters(spark):
    assert jaccard_classes(create_df(spark, [])).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_meets_target_recall_within_hash_budget(threshold):
    num_bands, rows_per_band = SimilarityConfig(threshold=threshold).banding()
    assert num_bands * rows_per_band <= 128
    assert 1 - (1 - threshold**rows_per_band) ** num_bands >= 0.9999


def test_band_collision_rate_matches_theoretical_probability():
    config = SimilarityConfig()
    texts = [generate_text(104, seed) for seed in range(400)]
    truncated_texts = [" ".join(text.split()[:84]) for text in texts]
    band_hashes = [
        config.band_hashes(pa.array(batch)).flatten()
        for batch in (texts, truncated_texts)
    ]
    assert np.equal(*band_hashes).mean() == pytest.approx(
        0.8 ** config.banding()[1], abs=0.02
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.1, max_hashes=8)
