from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from kithbook.llm.corpus import read_documents, read_labels
from kithbook.llm.quality_rules import (
    Threshold,
    assess_quality,
    filter_by_quality_rules,
)
from kithbook.llm.queries import rule_verdicts
from kithbook.llm.sql import RULE_VERDICTS
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    add_clashing_columns,
    create_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_row_counts, executed_plan, collect_rows

_LINES = [generate_text(12, seed) for seed in range(10)]
# Synthetic texts, each designed to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "n_words": generate_text(49, seed=1),
    "repeat_word_ratio": " ".join(
        [generate_text(30, seed=2)] * 2 + [generate_text(55, seed=3)]
    ),
    "mean_word_length": generate_text(60, seed=4) + "x" * 500,
    "symbol_ratio": generate_text(60, seed=5) + "#" * 7,
    "exclamation_ratio": generate_text(60, seed=6) + "!" * 16,
    "stop_word_ratio": " ".join(f"word{number}" for number in range(60)),
    "dup_line_ratio": "\nagain\n".join(_LINES),
    "bullet_line_ratio": "\n".join(f" • {line}" for line in _LINES),
    "ellipsis_line_ratio": "...\r\n".join(_LINES),
}
ROWS = [*enumerate(FAILING_TEXT_BY_RULE.values()), *EDGE_CASE_DOCUMENTS]


@pytest.mark.parametrize("rows", [None, ROWS, []], ids=["sample", "odd", "empty"])
def test_rule_verdicts_match_sql(spark, sample, tmp_path, rows):
    corpus_dir = sample if rows is None else write_corpus(tmp_path, rows)
    with duckdb.connect() as connection:
        connection.register("documents", read_documents(spark, corpus_dir).toArrow())
        expected = connection.sql(RULE_VERDICTS)
        assert rule_verdicts(spark, corpus_dir).columns == expected.columns
        assert collect_row_counts(rule_verdicts(spark, corpus_dir)) == Counter(
            expected.fetchall()
        )


def test_each_rule_flags_only_its_own_violation(spark):
    failed_df = create_df(spark, enumerate(FAILING_TEXT_BY_RULE.values())).select(
        assess_quality("text")["failed"]
    )
    assert sorted(collect_rows(failed_df)) == [
        ([metric],) for metric in sorted(FAILING_TEXT_BY_RULE)
    ]


def test_counts_match_hand_computed_values(spark):
    documents_df = create_df(spark, [(1, "a b c d\n\né|a b c\n\na b c d")])
    ((counts,),) = collect_rows(documents_df.select(assess_quality("text")["counts"]))
    assert list(counts.values())[:5] == [11, 13, 1, 1, 8]


def test_filter_preserves_passing_rows_without_shuffle_or_python_udf(spark):
    documents_df = add_clashing_columns(create_df(spark, ROWS))
    filtered_df = filter_by_quality_rules(documents_df)
    assert filtered_df.columns == documents_df.columns
    expected = [row for row in EDGE_CASE_DOCUMENTS if len((row[1] or "").split()) >= 50]
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(expected)
    assert not any(
        node in executed_plan(filtered_df) for node in ("Exchange", "Python")
    )
    assert (
        filter_by_quality_rules(documents_df, [Threshold("n_words", most=0)]).count()
        == 5
    )


def test_rules_agree_with_sample_labels(spark, sample):
    labeled_df = rule_verdicts(spark, sample).join(read_labels(spark, sample), "doc_id")
    pass_rates_df = (
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rates = dict(collect_rows(pass_rates_df))
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.03
