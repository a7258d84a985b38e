"""Rule-based quality filtering: a table of thresholds compiled into one projection.

The kinds of measure follow Rae et al., "Scaling language models" (2021), appendix A. Everything is
a built-in expression over one row, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithbook.llm.corpus import empty_if_null
from kithbook.llm.expressions import (
    WORD_PATTERN,
    count_where,
    high_half,
    let,
    low_half,
    find_matches,
    pack_int_pair,
)

SYMBOL_PATTERN = "[#*$%&|<>]"

# The commonest function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have not or an
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un du une que est pour qui dans par pas au sur avec ne ce il
    de la que el en y a los se del las un por con no una su para es al lo como más
    """.split())

# Each ratio as the count above the line and the count below it.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive limits on one of ``RATIOS`` or on a count of :func:`text_counts`."""

    measure: str
    least: float = 0.0
    most: float = float("inf")

    def holds(self, counts: Column) -> Column:
        if self.measure not in RATIOS:
            return counts[self.measure].between(self.least, self.most)
        above, below = RATIOS[self.measure]
        return (counts[above] / F.greatest(counts[below], F.lit(1))).between(
            self.least, self.most
        )


BASE_THRESHOLDS = (
    Threshold("n_words", least=50),
    Threshold("repeat_word_ratio", most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", least=3, most=10),
    Threshold("symbol_ratio", most=0.1),
    Threshold("exclamation_ratio", most=0.25),
    Threshold("stop_word_ratio", least=0.04),
    Threshold("dup_line_ratio", most=0.3),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)


def assess_quality(
    text: Column | str,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """A struct of a whole text's ``counts`` and the measures that ``failed`` their thresholds.

    A null text is empty. Its counts are 0, and so is any ratio with nothing below the line.
    """

    def verdict(counts: Column) -> Column:
        failures = [F.when(~each.holds(counts), each.measure) for each in thresholds]
        failed = F.array_compact(F.array(*failures).cast("array<string>"))
        return F.struct(counts.alias("counts"), failed.alias("failed"))

    return let(text_counts(text, stop_words), verdict)


def filter_by_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows whose ``text`` meets every threshold, unchanged. Repeated rows fare alike."""
    return documents.filter(
        F.size(assess_quality("text", thresholds, stop_words)["failed"]) == 0
    )


def text_counts(text: Column | str, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """A struct of what the rules count in a text.

    Words are separated by ASCII white space, and only lines with a word count. A duplicate line
    equals an earlier one. A repeat word lies in a run of three words that occurs more than once.
    """
    text = empty_if_null(text)
    spellings = sorted({*stop_words, *(word.capitalize() for word in stop_words)})

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_stop_words": count_where(words, lambda word: word.isin(spellings)),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_where(
                lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]")
            ),
            "n_ellipsis_lines": count_where(lines, _ends_with_ellipsis),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in named.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        find_matches(text, WORD_PATTERN),
        lambda words: let(worded_lines, lambda lines: counts(words, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    ending = F.rtrim(F.replace(line, F.lit("\r")))
    return ending.endswith("...") | ending.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Sorting by hash finds the few runs that may repeat; sorting those by their words decides."""

    def run(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def spelled_out(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *run(start)).alias("run"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashed = F.transform(
        starts, lambda start: pack_int_pair(F.xxhash64(*run(start)), start)
    )
    suspects = F.transform(
        _find_duplicates_by_key(hashed, high_half),
        lambda each: spelled_out(low_half(each).cast("int")),
    )
    covered = F.transform(
        _find_duplicates_by_key(suspects, lambda each: each["run"])["start"],
        lambda start: F.array(start, start + 1, start + 2),
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. Items must sort by their key first."""
    return let(
        F.sort_array(items),
        lambda ordered: F.filter(
            ordered,
            lambda item, at: (key(item) == key(F.get(ordered, at - 1)))
            | (key(item) == key(F.get(ordered, at + 1))),
        ),
    )
