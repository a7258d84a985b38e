import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kithbook.llm.corpus import read_documents
from kithbook.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
)
from kithbook.llm.queries import packing_layout, tokenize_into_pieces
from kithbook.llm.tokens import vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    add_clashing_columns,
    create_df,
    write_corpus,
)
from tests.support import collect_row_counts, collect_rows
from tests.support import settings as session_settings


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_is_optimal(available, capacity):
    chosen = solve_subset_sum(available, capacity)
    choices = product(
        *(range(0, length * n + 1, length) for length, n in available.items())
    )
    assert chosen <= Counter(available)
    assert sum(chosen.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_places_all_pieces_with_bounded_pattern_count(histogram):
    patterns = plan_sequences(histogram, 64)
    placed = Counter()
    for piece_counts, num_sequences in patterns:
        assert sum(length * count for length, count in piece_counts.items()) <= 64
        placed.update(
            {length: count * num_sequences for length, count in piece_counts.items()}
        )
    assert placed == histogram
    assert len(patterns) <= 3 * 64


def test_plan_uses_fewer_sequences_than_greedy_packing():
    assert (
        sum(
            pattern.sequences
            for pattern in plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10)
        )
        == 2
    )


def _get_sequence_lengths(layout_df):
    """Assert that sequence IDs and piece offsets are contiguous and return the sequence lengths."""
    lengths = defaultdict(int)
    for seq_id, offset, length in sorted(
        collect_rows(layout_df, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[seq_id]
        lengths[seq_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_DOCUMENTS, []], ids=["sample", "odd", "empty"]
)
def test_each_token_belongs_to_exactly_one_piece(spark, sample, tmp_path, rows):
    corpus_dir = sample if rows is None else write_corpus(tmp_path, rows)
    tokenizer = Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))
    expected = Counter()
    for doc_id, text in collect_rows(
        read_documents(spark, corpus_dir), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected[doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    layout_df = packing_layout(spark, corpus_dir)
    assert {dtype for _, dtype in layout_df.dtypes} == {"bigint"}
    assert collect_row_counts(layout_df.drop("sequence_id", "offset")) == expected
    sequence_lengths = _get_sequence_lengths(layout_df)
    assert max(sequence_lengths, default=0) <= 1024
    assert rows is not None or np.mean(sequence_lengths) > 0.99 * 1024


def test_packing_is_independent_of_partitioning_with_skewed_lengths(spark):
    length = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 16 + 1)
    pieces_df = add_clashing_columns(spark.range(3_000)).withColumn("length", length)
    layout_df = pack_pieces(pieces_df, capacity=16)
    assert layout_df.columns == pieces_df.columns
    assert max(_get_sequence_lengths(layout_df)) == 16
    expected = collect_row_counts(layout_df)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_row_counts(pack_pieces(pieces_df.repartition(5), capacity=16))
            == expected
        )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 16 tokens"):
        pack_pieces(
            spark.range(1).select(F.lit(length).cast("int").alias("length")),
            capacity=16,
        )


@pytest.mark.parametrize(
    ("text", "ids"), [("a a a", [64, 257, 257, 0]), ("a a", [64, 257, 0])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, ids):
    layout_df = pack_pieces(
        tokenize_into_pieces(add_clashing_columns(create_df(spark, [(1, text)])))
    )
    ((_, packed, lengths),) = collect_rows(assemble_sequences(layout_df, pad_id=9))
    assert lengths == [len(ids)]
    assert np.frombuffer(packed, "<u4").tolist() == (
        ids if len(ids) == 4 else ids + [9] * 1021
    )
