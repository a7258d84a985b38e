from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kithbook.llm.fingerprints import (
    CHARACTER_SYMBOL,
    fingerprint_similarity,
    order_min_hash,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    add_clashing_columns,
    create_df,
    generate_text,
    apply_random_edits,
)
from tests.support import executed_plan, collect_rows


def _mean_similarity(spark, pairs, **options):
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(2)
    similarity = fingerprint_similarity(
        order_min_hash("a", **options), order_min_hash("b", **options)
    )
    return pairs_df.agg(F.avg(similarity)).first()[0]


def test_fingerprints_match_brute_force_kmer_ranking(spark):
    texts = [
        generate_text(60, seed=1),
        "la " * 40,
        "one two three " * 9 + generate_text(10, seed=2),
        "a b c d",
    ]
    kmers = []
    for doc_id, text in enumerate(texts):
        words, occurrences = text.split(), Counter()
        for position, kmer in enumerate(zip(words, words[1:], words[2:])):
            kmers += [
                (doc_id, slot, position, occurrences[kmer], *kmer) for slot in range(8)
            ]
            occurrences[kmer] += 1
    schema = "id int, slot long, at int, n int, a string, b string, c string"
    kmers_df = spark.createDataFrame(kmers, schema)
    kmer_hash = F.pmod(F.xxhash64("a", "b", "c"), 2**32)
    occurrence_hash = F.when(F.col("n") == 0, kmer_hash).otherwise(
        F.pmod(F.xxhash64(kmer_hash, "n"), 2**32)
    )
    slot_window = Window.partitionBy("id", "slot").orderBy(
        F.pmod(occurrence_hash - F.col("slot") * 2**29, 2**32)
    )
    slot_hashes_df = (
        kmers_df.withColumns(
            {"value": occurrence_hash, "rank": F.row_number().over(slot_window)}
        )
        .filter("rank <= 2")
        .groupBy("id", "slot")
        .agg(F.xxhash64(F.sort_array(F.collect_list(F.struct("at", "value")))["value"]))
    )
    expected = [
        f"{slot_hash % 2**32:08x}"
        for _, _, slot_hash in sorted(collect_rows(slot_hashes_df))
    ]
    actual_df = create_df(spark, enumerate(texts)).select(
        "doc_id", order_min_hash("text", slots=8)
    )
    assert (
        "-".join(
            fingerprint for _, fingerprint in sorted(collect_rows(actual_df))
        ).split("-")
        == expected
    )


def test_similarity_decreases_with_edit_count(spark):
    texts = [generate_text(300, seed) for seed in range(20)]
    similarities = [
        _mean_similarity(
            spark,
            [(text, apply_random_edits(text, num_edits, len(text))) for text in texts],
        )
        for num_edits in (0, 3, 15, 60)
    ]
    assert similarities[0] == 1 and similarities == sorted(
        set(similarities), reverse=True
    )
    # Three edits change 9 of 298 k-mers, and a slot matches only if both of its k-mers are shared.
    assert similarities[1] == pytest.approx((289 / 307) ** 2, abs=0.04)
    assert _mean_similarity(spark, list(zip(texts, texts[1:]))) < 0.01


def test_order_and_repetition_affect_similarity_of_identical_kmer_sets(spark):
    halves = [
        [" ".join(f"{prefix}{n}-{i}" for i in range(200)) for prefix in "ab"]
        for n in range(20)
    ]
    swapped_pairs = [(f"{a} {b}", f"{b} {a}") for a, b in halves]
    assert _mean_similarity(spark, swapped_pairs, k=1, tuple_size=1) == 1
    assert _mean_similarity(spark, swapped_pairs, k=1) == pytest.approx(0.5, abs=0.06)
    assert (
        _mean_similarity(spark, [("ab" * 30, "ab" * 300)], symbol=CHARACTER_SYMBOL)
        < 0.1
    )


def test_text_without_spaces_is_compared_by_character(spark):
    text = "".join(map(chr, range(0x4E00, 0x4F00)))
    assert _mean_similarity(spark, [(text, text[:99] + text[100:])]) > 0.8


def test_edge_case_rows_get_one_fingerprint_per_distinct_text(spark):
    result_df = add_clashing_columns(create_df(spark, EDGE_CASE_DOCUMENTS)).select(
        "text", order_min_hash("text")
    )
    actual = {
        ((text or "").strip(), fingerprint)
        for text, fingerprint in collect_rows(result_df)
    }
    assert (
        len(actual)
        == len({text for text, _ in actual})
        == len({fingerprint for _, fingerprint in actual})
    )
    assert {len(fingerprint) for _, fingerprint in actual} == {64 * 9 - 1}
    assert not any(node in executed_plan(result_df) for node in ("Exchange", "Python"))
    assert not collect_rows(create_df(spark, []).select(order_min_hash("text")))
