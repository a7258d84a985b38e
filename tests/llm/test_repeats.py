import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithbook.llm import repeats
from kithbook.llm.repeats import remove_repeats, strip_repeated_text
from kithbook.llm.suffix_array import adjacent_common_prefixes, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    add_clashing_columns,
    create_df,
    generate_text,
    apply_random_edits,
)
from tests.support import collect_row_counts, collect_rows


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=120), st.integers(1, 20))
def test_suffix_array_is_sorted_and_lcp_array_is_correct(values, depth):
    text = bytes(values)
    data = np.array(values, np.uint8)
    suffixes = suffix_array(data, depth)
    assert sorted(suffixes) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in suffixes]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    lcp = adjacent_common_prefixes(data, suffixes, depth)
    assert list(lcp[1:]) == [len(commonprefix(pair)) for pair in pairwise(prefixes)]


def _build_corpus():
    rng = random.Random(1)
    passage = generate_text(70, seed=1)
    base = generate_text(400, seed=2)
    letters = "".join(rng.choices("abcdefghij", k=70_000))
    texts = [
        f"{generate_text(40, seed)} {passage} {generate_text(40, -seed - 500)}"
        for seed in range(10, 70)
    ]
    texts += [apply_random_edits(base, 6, seed) for seed in range(12)]
    texts += [
        f"<{letters[:199]}>",
        f"[{letters[:199]}]",
        f"<{letters[300:500]}>",
        letters[300:500],
    ]
    # One passage spans two documents; another crosses a chunk boundary within a long document.
    texts += [letters[1000:1150], letters[1150:1300], letters[1000:1300]]
    texts += [letters[2000:], letters[67_400:67_700]]
    texts += [
        "q" * 200,
        "r" * 201,
        "ab" * 100 + "a",
        "cd" * 101,
        "wow " * 20_000,
        "\0" * 300,
    ]
    texts += [f"{generate_text(50, seed=3)} between {generate_text(50, seed=3)}"]
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


def _brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        spans = tuple(run.span() for run in re.finditer(b"x+", mask))
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )


@pytest.mark.parametrize(
    ("window", "group_bytes"),
    [(200, 2**22), (200, 2_000), (25, 2_000)],
    ids=["whole groups", "spread groups", "short windows"],
)
def test_remove_repeats_matches_brute_force(spark, as_if_large, window, group_bytes):
    rows = _build_corpus()
    result_df = remove_repeats(
        add_clashing_columns(create_df(spark, rows)), window, group_bytes
    )
    actual = Counter(
        (doc_id, tuple((span["start"], span["end"]) for span in spans), kept_bytes)
        for doc_id, spans, kept_bytes in collect_rows(
            result_df, "doc_id", "removed", "kept_bytes"
        )
    )
    assert actual == Counter(_brute_force(rows, window))


def test_strip_repeated_text_respects_utf8_character_boundaries(spark):
    passage = generate_text(60, seed=4)
    # In UTF-8, é and © share their last byte, and é and è share their first byte.
    documents_df = add_clashing_columns(
        create_df(spark, [(1, f"é{passage}é"), (2, f"©{passage}è"), (3, None)])
    )
    result_df = strip_repeated_text(documents_df)
    assert result_df.columns == documents_df.columns
    assert sorted(collect_rows(result_df, "doc_id", "text")) == [
        (1, "éé"),
        (2, "©è"),
        (3, ""),
    ]


def test_heavily_duplicated_row_does_not_cause_task_skew(spark, monkeypatch):
    original_search = repeats._search_groups

    def search_with_row_limit(batches, window):
        batches = list(batches)
        if sum(map(len, batches)) > 200:
            raise AssertionError("the passages of every copy reached one task")
        return original_search(batches, window)

    monkeypatch.setattr(repeats, "_search_groups", search_with_row_limit)
    text = generate_text(100, seed=5)
    rows = [(None, text)] * 1_000 + [(1, f"<{text[:300]}>")]
    result_df = remove_repeats(create_df(spark, rows))
    assert collect_row_counts(result_df, "doc_id", "kept_bytes") == Counter(
        {(None, b""): 1_000, (1, b"<>"): 1}
    )


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(create_df(spark, [])).count() == 0
