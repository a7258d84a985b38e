import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kithbook.llm.corpus import read_documents
from kithbook.llm.queries import SECRET_CONFIG_KEY
from kithbook.llm.tokens import vocabulary_file
from kithbook.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    add_clashing_columns,
    generate_text,
    apply_random_edits,
    write_corpus,
)
from tests.support import collect_rows, settings


@pytest.fixture(autouse=True)
def secret(spark):
    # This secret and the email address below are dummy test values.
    with settings(spark, {SECRET_CONFIG_KEY: "made up"}):
        yield


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_text = generate_text(200, seed=1)
    shared_passage = generate_text(60, seed=2)
    rows = [
        (1, clean_text),
        (2, clean_text),
        (3, apply_random_edits(clean_text, 2, seed=3)),
        (4, f"{generate_text(90, seed=4)} <{shared_passage}>"),
        (5, f"[{shared_passage}] {generate_text(90, seed=5)}"),
        (6, f"{generate_text(90, seed=6)} jo@example.com"),
        (7, clean_text.replace(" ", " | ")),
    ]
    corpus_dir = write_corpus(tmp_path, rows + EDGE_CASE_DOCUMENTS)
    stage_dfs = [add_clashing_columns(read_documents(spark, corpus_dir))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    test_case_dfs = [df.filter("doc_id BETWEEN 1 AND 7") for df in stage_dfs]
    stage_texts = [
        dict(collect_rows(df, "doc_id", "text")) for df in test_case_dfs[:-1]
    ]
    assert [sorted(texts_by_id) for texts_by_id in stage_texts[1:]] == [
        [1, 2, 3, 4, 5, 6]
    ] + [[1, 4, 5, 6]] * 3
    assert stage_texts[3] == {
        1: clean_text,
        4: f"{generate_text(90, 4)} <>",
        5: f"[] {generate_text(90, 5)}",
        6: rows[5][1],
    }
    assert [
        doc_id
        for doc_id, text in stage_texts[4].items()
        if text != stage_texts[3][doc_id]
    ] == [6]
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_rows(stage_dfs[4], "text", "n_chars")
    )

    encode = Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json"))).encode
    token_chunks = collect_rows(test_case_dfs[5], "doc_id", "ids")
    expected = {
        doc_id: [*encode(text).ids, 0] for doc_id, text in stage_texts[4].items()
    }
    assert {
        doc_id: np.frombuffer(ids, "<u4").tolist() for doc_id, ids in token_chunks
    } == expected
    assert stage_dfs[5].filter("start = 0").count() == stage_dfs[4].count()


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
